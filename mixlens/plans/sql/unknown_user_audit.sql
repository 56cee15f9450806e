-- Per source and month of created_at: all rows, and the rows whose user is null or unknown.
WITH feed AS (
    SELECT 'ledger' AS source, created_at, user_key, amount FROM ledger_entries
    UNION ALL
    SELECT 'external', created_at, user_key, amount FROM external_entries
),
flagged AS (
    SELECT f.source, strftime(f.created_at, '%Y%m') AS month_key, f.user_key, f.amount,
           f.user_key IS NULL OR f.user_key NOT IN (SELECT user_key FROM app_users WHERE user_key IS NOT NULL) AS dropped
    FROM feed f
)
SELECT source, month_key,
       count(*) AS rows,
       count(*) FILTER (WHERE dropped) AS dropped_rows,
       sum(abs(amount)) FILTER (WHERE dropped) AS dropped_abs_volume,
       count(DISTINCT user_key) FILTER (WHERE dropped) AS unknown_users
FROM flagged
GROUP BY 1, 2
