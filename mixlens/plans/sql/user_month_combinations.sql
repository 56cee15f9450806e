-- Each active user's exact code set per calendar month of created_at, with the user's totals.
WITH per_code AS (
    SELECT strftime(created_at, '%Y%m') AS month_key, user_key, code,
           count(*) AS tx_count, sum(amount) AS net_volume, sum(abs(amount)) AS abs_volume
    FROM ({report_population})
    GROUP BY 1, 2, 3
)
SELECT month_key, user_key,
       string_agg(CAST(code AS VARCHAR), '/' ORDER BY code) AS combination,
       count(*) AS feature_count,
       CAST(sum(tx_count) AS BIGINT) AS tx_count,
       sum(net_volume) AS net_volume,
       sum(abs_volume) AS abs_volume
FROM per_code
GROUP BY 1, 2
