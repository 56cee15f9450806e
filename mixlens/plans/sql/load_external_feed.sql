-- The partner rows aligned to the ledger's columns, with the month of their created_at.
SELECT tx_id, created_at, user_key, feature_type, amount,
       CAST(NULL AS DECIMAL(19, 4)) AS resulting_balance, CAST(NULL AS BIGINT) AS starting_request_id,
       CAST(NULL AS INTEGER) AS remittance_type, CAST(NULL AS INTEGER) AS card_tx_type,
       CAST(NULL AS BOOLEAN) AS is_offline, memo, loaded_at,
       strftime(created_at, '%Y%m') AS month_key
FROM external_entries
