-- Users per month by their number of distinct codes, and their share of the month's users.
-- The share is rounded half away from zero to 9 places with integer arithmetic.
WITH sizes AS (
    SELECT month_key, feature_count, count(*) AS user_count
    FROM ({user_month_combinations})
    GROUP BY 1, 2
),
months AS (
    SELECT month_key, sum(user_count) AS active_users FROM sizes GROUP BY 1
)
SELECT s.month_key, s.feature_count, s.user_count,
       CAST(((2000000000 * CAST(s.user_count AS HUGEINT) + m.active_users) // (2 * m.active_users)) / 1000000000
            AS DECIMAL(10, 9)) AS user_share
FROM sizes s JOIN months m USING (month_key)
