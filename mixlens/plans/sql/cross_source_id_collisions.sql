-- Entry ids present in both the ledger and the partner feed, with row counts on each side.
SELECT l.tx_id, l.ledger_rows, e.external_rows
FROM (SELECT tx_id, count(*) AS ledger_rows FROM ledger_entries GROUP BY tx_id) l
JOIN (SELECT tx_id, count(*) AS external_rows FROM external_entries GROUP BY tx_id) e USING (tx_id)
