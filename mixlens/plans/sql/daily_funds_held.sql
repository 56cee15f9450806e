-- For every day, each known user's latest balance up to its end.
WITH days AS (SELECT CAST(unnest(generate_series(DATE '{start}', DATE '{end}' - 1, INTERVAL 1 DAY)) AS DATE) AS day),
balances AS (
    SELECT * FROM ledger_entries
    WHERE created_at >= TIMESTAMP '{start}' AND created_at < TIMESTAMP '{end}' AND resulting_balance IS NOT NULL
      AND user_key IN (SELECT user_key FROM app_users)
),
latest AS (
    SELECT d.day, b.resulting_balance AS balance
    FROM days d JOIN balances b ON b.created_at < d.day + 1
    QUALIFY row_number() OVER (PARTITION BY d.day, b.user_key ORDER BY b.created_at DESC, b.tx_id DESC, b.loaded_at DESC, b.resulting_balance DESC) = 1
)
SELECT d.day, count(l.balance) AS user_count, coalesce(sum(l.balance) FILTER (l.balance > 0), 0) AS funds_held,
       coalesce(sum(l.balance) FILTER (l.balance < 0), 0) AS overdrawn
FROM days d LEFT JOIN latest l USING (day) GROUP BY d.day
