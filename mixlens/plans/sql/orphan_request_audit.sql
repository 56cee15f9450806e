-- Per month of created_at: ledger type-1 rows, and those whose transfer direction is unknown
-- (no request id, no matching request, or a request without a direction).
WITH transfers AS (
    SELECT strftime(l.created_at, '%Y%m') AS month_key, l.amount,
           t.bank_transfer_type IS NULL AS orphan
    FROM ledger_entries l
    LEFT JOIN transfer_requests t ON t.request_id = l.starting_request_id
    WHERE l.feature_type = 1
)
SELECT month_key, count(*) AS type1_rows, count(*) FILTER (WHERE orphan) AS orphan_rows,
       sum(abs(amount)) FILTER (WHERE orphan) AS orphan_abs_volume
FROM transfers
GROUP BY 1
