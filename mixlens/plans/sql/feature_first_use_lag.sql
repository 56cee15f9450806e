-- Days from registration to the first use of each code, for users who registered in the window.
WITH first_use AS (
    SELECT u.user_key, p.code, date_diff('day', CAST(any_value(u.registered_at) AS DATE), CAST(min(p.created_at) AS DATE)) AS lag
    FROM ({report_population}) p JOIN app_users u USING (user_key)
    WHERE u.registered_at >= TIMESTAMP '{start}' AND u.registered_at < TIMESTAMP '{end}' AND p.created_at >= u.registered_at
    GROUP BY 1, 2
),
placed AS (
    SELECT code, lag, row_number() OVER (PARTITION BY code ORDER BY lag) AS place, count(*) OVER (PARTITION BY code) AS n
    FROM first_use
)
SELECT code, count(*) AS user_count,
       CAST(min(lag) FILTER (place = (25 * n + 99) // 100) AS INTEGER) AS p25_days,
       CAST(min(lag) FILTER (place = (50 * n + 99) // 100) AS INTEGER) AS median_days,
       CAST(min(lag) FILTER (place = (75 * n + 99) // 100) AS INTEGER) AS p75_days,
       CAST(min(lag) FILTER (place = (90 * n + 99) // 100) AS INTEGER) AS p90_days,
       CAST(max(lag) AS INTEGER) AS max_days
FROM placed GROUP BY code
