-- The combination report of an archive month on raw types, for known users.
WITH population AS (
    SELECT r.user_key, CAST(r.feature_type AS DECIMAL(16, 2)) AS code, r.amount
    FROM ledger_archive r
    WHERE r.created_at >= TIMESTAMP '{start}' AND r.created_at < TIMESTAMP '{end}'
      AND r.feature_type IS NOT NULL
      AND r.user_key IN (SELECT user_key FROM app_users)
),
user_sets AS (
    SELECT user_key, string_agg(CAST(code AS VARCHAR), '/' ORDER BY code) AS combination, count(*) AS feature_count
    FROM (SELECT DISTINCT user_key, code FROM population)
    GROUP BY user_key
),
totals AS (
    SELECT s.combination, any_value(s.feature_count) AS feature_count, count(DISTINCT p.user_key) AS user_count,
           count(*) AS tx_count, sum(abs(p.amount)) AS abs_volume, sum(p.amount) AS net_volume
    FROM population p JOIN user_sets s USING (user_key)
    GROUP BY 1
),
ages AS (
    SELECT s.combination, CAST(sum(date_diff('day', a.date_of_birth, DATE '{start}')) AS HUGEINT) AS age_days_sum,
           count(*) AS age_users
    FROM user_sets s JOIN app_users a USING (user_key)
    WHERE a.user_type IS NOT NULL AND a.user_type <> 0 AND a.date_of_birth < DATE '{start}'
    GROUP BY 1
),
scored AS (
    SELECT t.*, g.age_days_sum, g.age_users,
           rank() OVER (ORDER BY t.user_count DESC) AS rank_users,
           rank() OVER (ORDER BY round(t.abs_volume, 2) DESC NULLS LAST) AS rank_volume,
           sum(t.user_count) OVER () AS all_users
    FROM totals t LEFT JOIN ages g USING (combination)
)
SELECT '{month_key}' AS month_key, combination, feature_count,
       CAST(((age_days_sum * 20000 + age_users * 36525) // (age_users * 73050)) / 100 AS DECIMAL(15, 2)) AS avg_age,
       user_count, tx_count, round(abs_volume, 2) AS abs_volume, round(net_volume, 2) AS net_volume,
       rank_users, rank_volume,
       CAST(((2000000000 * CAST(user_count AS HUGEINT) + all_users) // (2 * all_users)) / 1000000000
            AS DECIMAL(10, 9)) AS user_share
FROM scored
