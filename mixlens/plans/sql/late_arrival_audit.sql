-- Per month of created_at: rows, and rows loaded on or after the first instant of the next month.
WITH feed AS (
    SELECT created_at, loaded_at, amount FROM ledger_entries
    UNION ALL
    SELECT created_at, loaded_at, amount FROM external_entries
),
flagged AS (
    SELECT strftime(created_at, '%Y%m') AS month_key, amount,
           loaded_at >= date_trunc('month', created_at) + INTERVAL 1 MONTH AS late
    FROM feed
)
SELECT month_key, count(*) AS rows, count(*) FILTER (WHERE late) AS late_rows,
       sum(abs(amount)) FILTER (WHERE late) AS late_abs_volume,
       count(*) FILTER (WHERE late) > 0 AS needs_backfill
FROM flagged
GROUP BY 1
