-- How each code's mean balance, volume and rows per user and ticket size differ from its
-- combination's; null when a divisor is 0 or a value is undefined.
WITH population AS ({report_population}),
user_sets AS (
    SELECT user_key, string_agg(CAST(code AS VARCHAR), '/' ORDER BY code) AS combination
    FROM (SELECT DISTINCT user_key, code FROM population)
    GROUP BY user_key
),
tagged AS (
    SELECT s.combination, p.code, p.amount, p.resulting_balance
    FROM population p JOIN user_sets s USING (user_key)
),
per_code AS (
    SELECT combination, code, CAST(count(*) AS DOUBLE) AS n_f, CAST(sum(abs(amount)) AS DOUBLE) AS a_f,
           CAST(sum(resulting_balance) AS DOUBLE) / nullif(count(resulting_balance), 0) AS b_f
    FROM tagged GROUP BY 1, 2
),
per_combination AS (
    SELECT combination, CAST(count(*) AS DOUBLE) AS n, CAST(sum(abs(amount)) AS DOUBLE) AS a,
           CAST(sum(resulting_balance) AS DOUBLE) / nullif(count(resulting_balance), 0) AS b
    FROM tagged GROUP BY 1
),
users AS (SELECT combination, CAST(count(*) AS DOUBLE) AS u FROM user_sets GROUP BY 1)
SELECT '{month_key}' AS month_key, f.combination, f.code,
       (f.b_f - c.b) / nullif(c.b, 0) AS balance_dev,
       (f.a_f / u.u - c.a / u.u) / nullif(c.a / u.u, 0) AS volume_per_user_dev,
       (f.n_f / u.u - c.n / u.u) / nullif(c.n / u.u, 0) AS tx_per_user_dev,
       (c.a / c.n - f.a_f / f.n_f) / nullif(f.a_f / f.n_f, 0) AS ticket_dev
FROM per_code f JOIN per_combination c USING (combination) JOIN users u USING (combination)
