-- Per combination and each of its codes: the combination's users, the code's rows and sums,
-- and its means, rounded half away from zero to 2 places with integer arithmetic.
WITH population AS ({report_population}),
user_sets AS (
    SELECT user_key, string_agg(CAST(code AS VARCHAR), '/' ORDER BY code) AS combination
    FROM (SELECT DISTINCT user_key, code FROM population)
    GROUP BY user_key
),
per_code AS (
    SELECT s.combination, p.code, count(*) AS tx_count,
           sum(p.amount) AS net_volume, sum(abs(p.amount)) AS abs_volume,
           CAST(sum(abs(p.amount)) * 10000 AS HUGEINT) AS volume_units,
           CAST(sum(p.resulting_balance) * 10000 AS HUGEINT) AS balance_units,
           count(p.resulting_balance) AS balance_count
    FROM population p JOIN user_sets s USING (user_key)
    GROUP BY 1, 2
),
users AS (
    SELECT combination, count(*) AS user_count FROM user_sets GROUP BY 1
)
SELECT '{month_key}' AS month_key, c.combination, c.code, u.user_count, c.tx_count, c.net_volume, c.abs_volume,
       CAST(sign(balance_units) * ((abs(balance_units) * 100 + 5000 * balance_count) // nullif(10000 * balance_count, 0)) / 100
            AS DECIMAL(15, 2)) AS avg_balance,
       CAST(((volume_units * 100 + 5000 * u.user_count) // (10000 * u.user_count)) / 100 AS DECIMAL(15, 2)) AS volume_per_user,
       CAST(((c.tx_count * 200 + u.user_count) // (2 * u.user_count)) / 100 AS DECIMAL(15, 2)) AS tx_per_user,
       CAST(((volume_units * 100 + 5000 * c.tx_count) // (10000 * c.tx_count)) / 100 AS DECIMAL(15, 2)) AS avg_ticket
FROM per_code c JOIN users u USING (combination)
