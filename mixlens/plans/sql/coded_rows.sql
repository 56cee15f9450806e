-- Ledger and partner rows of one window with their refined feature code.
-- Placeholders: {start} and {end} bound created_at as [start, end).
WITH raw_rows AS (
    SELECT 'ledger' AS source, tx_id, created_at, user_key, feature_type, amount,
           resulting_balance, starting_request_id, remittance_type, card_tx_type, is_offline
    FROM ledger_entries
    WHERE created_at >= TIMESTAMP '{start}' AND created_at < TIMESTAMP '{end}'
    UNION ALL
    SELECT 'external', tx_id, created_at, user_key, feature_type, amount,
           NULL, NULL, NULL, NULL, NULL
    FROM external_entries
    WHERE created_at >= TIMESTAMP '{start}' AND created_at < TIMESTAMP '{end}'
)
SELECT r.source, r.tx_id, r.created_at, r.user_key, r.feature_type, r.amount, r.resulting_balance,
       CAST(CASE
           WHEN r.feature_type IN (7, 32) AND r.remittance_type = 1 THEN r.feature_type + 0.10
           WHEN r.feature_type IN (7, 32) AND r.remittance_type = 0 THEN r.feature_type + 0.20
           WHEN r.feature_type = 1 AND t.bank_transfer_type = 0 THEN 1.00
           WHEN r.feature_type = 1 AND t.bank_transfer_type = 1 THEN 1.10
           WHEN r.feature_type = 2 AND r.card_tx_type = 0 THEN 2.00
           WHEN r.feature_type = 2 AND r.card_tx_type BETWEEN 2 AND 9 THEN 2 + r.card_tx_type * 0.10
           WHEN r.feature_type = 2 AND r.card_tx_type = 1 AND r.is_offline THEN 2.11
           WHEN r.feature_type = 2 AND r.card_tx_type = 1 AND NOT r.is_offline THEN 2.12
           ELSE r.feature_type
       END AS DECIMAL(16, 2)) AS code
FROM raw_rows r
LEFT JOIN transfer_requests t ON t.request_id = r.starting_request_id
