-- Per source and month of created_at: rows, distinct rows, distinct ids, exact copies and re-sent ids.
WITH counted AS (
    SELECT 'ledger' AS source, strftime(created_at, '%Y%m') AS month_key,
           count(*) AS rows,
           count(DISTINCT (tx_id, created_at, user_key, feature_type, amount, resulting_balance,
                           starting_request_id, remittance_type, card_tx_type, is_offline, loaded_at)) AS distinct_rows,
           count(DISTINCT tx_id) AS distinct_ids
    FROM ledger_entries GROUP BY 1, 2
    UNION ALL
    SELECT 'external', strftime(created_at, '%Y%m'),
           count(*),
           count(DISTINCT (tx_id, created_at, user_key, feature_type, amount, memo, loaded_at)),
           count(DISTINCT tx_id)
    FROM external_entries GROUP BY 1, 2
)
SELECT source, month_key, rows, distinct_rows, distinct_ids,
       rows - distinct_rows AS exact_copies, distinct_rows - distinct_ids AS resent
FROM counted
