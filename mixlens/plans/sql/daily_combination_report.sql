-- Users grouped by the exact code set they used on each day, with measures, rank and share.
WITH population AS ({report_population}),
day_rows AS (SELECT CAST(created_at AS DATE) AS day, user_key, code, amount FROM population),
user_sets AS (
    SELECT day, user_key, string_agg(CAST(code AS VARCHAR), '/' ORDER BY code) AS combination, count(*) AS feature_count
    FROM (SELECT DISTINCT day, user_key, code FROM day_rows)
    GROUP BY 1, 2
),
totals AS (
    SELECT s.day, s.combination, any_value(s.feature_count) AS feature_count, count(DISTINCT r.user_key) AS user_count,
           count(*) AS tx_count, sum(abs(r.amount)) AS abs_volume, sum(r.amount) AS net_volume
    FROM day_rows r JOIN user_sets s USING (day, user_key)
    GROUP BY 1, 2
),
ages AS (
    SELECT s.day, s.combination, CAST(sum(date_diff('day', a.date_of_birth, s.day)) AS HUGEINT) AS age_days_sum,
           count(*) AS age_users
    FROM user_sets s JOIN app_users a USING (user_key)
    WHERE a.user_type IS NOT NULL AND a.user_type <> 0 AND a.date_of_birth < s.day
    GROUP BY 1, 2
),
scored AS (
    SELECT t.*, g.age_days_sum, g.age_users,
           rank() OVER (PARTITION BY t.day ORDER BY t.user_count DESC) AS rank_users,
           sum(t.user_count) OVER (PARTITION BY t.day) AS day_users
    FROM totals t LEFT JOIN ages g USING (day, combination)
)
SELECT day, combination, feature_count,
       CAST(((age_days_sum * 20000 + age_users * 36525) // (age_users * 73050)) / 100 AS DECIMAL(15, 2)) AS avg_age,
       user_count, tx_count, round(abs_volume, 2) AS abs_volume, round(net_volume, 2) AS net_volume, rank_users,
       CAST(((2000000000 * CAST(user_count AS HUGEINT) + day_users) // (2 * day_users)) / 1000000000
            AS DECIMAL(10, 9)) AS user_share
FROM scored
