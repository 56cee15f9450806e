-- Ledger rows of [{start}, {end}) with the refined code of the hand-run checks: the report's
-- rules except that type 32 keeps 32.00. No partner rows and no user join.
SELECT l.user_key, l.feature_type, l.amount,
       CAST(CASE
           WHEN l.feature_type = 7 AND l.remittance_type = 1 THEN 7.10
           WHEN l.feature_type = 7 AND l.remittance_type = 0 THEN 7.20
           WHEN l.feature_type = 1 AND t.bank_transfer_type = 0 THEN 1.00
           WHEN l.feature_type = 1 AND t.bank_transfer_type = 1 THEN 1.10
           WHEN l.feature_type = 2 AND l.card_tx_type = 0 THEN 2.00
           WHEN l.feature_type = 2 AND l.card_tx_type BETWEEN 2 AND 9 THEN 2 + l.card_tx_type * 0.10
           WHEN l.feature_type = 2 AND l.card_tx_type = 1 AND l.is_offline THEN 2.11
           WHEN l.feature_type = 2 AND l.card_tx_type = 1 AND NOT l.is_offline THEN 2.12
           ELSE l.feature_type
       END AS DECIMAL(16, 2)) AS code
FROM ledger_entries l
LEFT JOIN transfer_requests t ON t.request_id = l.starting_request_id
WHERE l.created_at >= TIMESTAMP '{start}' AND l.created_at < TIMESTAMP '{end}'
