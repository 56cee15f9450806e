-- Monthly totals: archive rows before {cutover}, ledger rows from it on.
SELECT strftime(created_at, '%Y%m') AS month_key,
       count(DISTINCT user_key) AS user_count,
       count(*) AS tx_count,
       sum(amount) AS net_volume,
       sum(abs(amount)) AS abs_volume
FROM (
    SELECT created_at, user_key, amount FROM ledger_archive WHERE created_at < TIMESTAMP '{cutover}'
    UNION ALL
    SELECT created_at, user_key, amount FROM ledger_entries WHERE created_at >= TIMESTAMP '{cutover}'
)
GROUP BY 1
