-- The report's rows: coded rows of known users with a known code.
SELECT c.source, c.tx_id, c.created_at, c.user_key, c.code, c.amount, c.resulting_balance
FROM ({coded_rows}) c
WHERE c.code IS NOT NULL
  AND c.user_key IN (SELECT user_key FROM app_users)
