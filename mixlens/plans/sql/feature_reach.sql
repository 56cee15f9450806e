-- Per calendar month and code: users who used the code at all, their share of the month's
-- active users (rounded half away from zero to 9 places), rows and absolute volume.
WITH monthly AS (
    SELECT strftime(created_at, '%Y%m') AS month_key, user_key, code, amount
    FROM ({report_population})
),
active AS (
    SELECT month_key, count(DISTINCT user_key) AS active_users FROM monthly GROUP BY 1
),
per_code AS (
    SELECT month_key, code, count(DISTINCT user_key) AS user_count, count(*) AS tx_count,
           round(sum(abs(amount)), 2) AS abs_volume
    FROM monthly
    GROUP BY 1, 2
)
SELECT p.month_key, p.code, p.user_count,
       CAST(((2000000000 * CAST(p.user_count AS HUGEINT) + a.active_users) // (2 * a.active_users)) / 1000000000
            AS DECIMAL(10, 9)) AS user_share,
       p.tx_count, p.abs_volume
FROM per_code p JOIN active a USING (month_key)
