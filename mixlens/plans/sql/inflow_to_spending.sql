-- For each inflow, the same user's first outflow at a later time; of several at that time, the lowest code.
WITH population AS ({report_population}),
outflows AS (SELECT user_key, created_at, min(code) AS code FROM population WHERE amount < 0 GROUP BY 1, 2),
followed AS (
    SELECT i.code AS inflow_code, i.amount, i.created_at, o.code AS next_code, o.created_at AS next_at
    FROM (SELECT * FROM population WHERE amount > 0) i
    ASOF LEFT JOIN outflows o ON i.user_key = o.user_key AND i.created_at < o.created_at
)
SELECT inflow_code, coalesce(CAST(next_code AS VARCHAR), 'none') AS next_code, count(*) AS inflow_count,
       sum(amount) AS inflow_volume, avg(date_diff('microsecond', created_at, next_at)) / 3600000000 AS mean_wait_hours
FROM followed GROUP BY 1, 2
