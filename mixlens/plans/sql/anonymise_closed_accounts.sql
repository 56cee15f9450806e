-- All stored rows; those of users without an account have neither a user nor a memo.
WITH stored AS (
    SELECT 'ledger' AS source, * FROM ledger_entries
    UNION ALL BY NAME SELECT 'external' AS source, * FROM external_entries
    UNION ALL BY NAME SELECT 'archive' AS source, * FROM ledger_archive
)
SELECT source, tx_id, created_at, CASE WHEN u.user_key IS NOT NULL THEN s.user_key END AS user_key, feature_type, amount, resulting_balance,
       starting_request_id, remittance_type, card_tx_type, is_offline, CASE WHEN s.user_key IS NULL OR u.user_key IS NOT NULL THEN memo END AS memo, loaded_at
FROM stored s LEFT JOIN app_users u ON u.user_key = s.user_key
