-- Users by month of registration, followed through the months of the window.
WITH active AS (
    SELECT strftime(created_at, '%Y%m') AS month_key, user_key, sum(abs(amount)) AS volume
    FROM ({report_population}) GROUP BY 1, 2
),
months AS (SELECT strftime(m, '%Y%m') AS month_key, m FROM (
    SELECT unnest(generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}' - INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS m)),
cohorts AS (
    SELECT user_key, date_trunc('month', registered_at) AS c, strftime(registered_at, '%Y%m') AS cohort_month FROM app_users
)
SELECT c.cohort_month, m.month_key,
       CAST(date_diff('month', any_value(c.c), any_value(m.m)) AS INTEGER) AS months_since,
       count(*) AS cohort_users, count(a.user_key) AS active_users,
       count(a.user_key) / count(*) AS retention_rate, sum(a.volume) AS abs_volume
FROM cohorts c JOIN months m ON m.month_key >= c.cohort_month
LEFT JOIN active a ON a.user_key = c.user_key AND a.month_key = m.month_key
GROUP BY c.cohort_month, m.month_key
