-- The ledger rows as stored: every input row with the month of its created_at.
SELECT *, strftime(created_at, '%Y%m') AS month_key
FROM ledger_entries
