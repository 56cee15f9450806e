-- Ledger users of one day with exactly one distinct code and a raw type-1 row: their totals,
-- and the sum of each member's absolute net amount.
WITH day_rows AS ({ledger_check_codes}),
members AS (
    SELECT user_key, sum(amount) AS net, count(*) AS tx
    FROM day_rows
    WHERE user_key IS NOT NULL
    GROUP BY user_key
    HAVING count(DISTINCT code) = 1 AND bool_or(feature_type = 1)
)
SELECT count(*) AS user_count, sum(net) AS net_volume, CAST(coalesce(sum(tx), 0) AS BIGINT) AS tx_count,
       sum(abs(net)) AS abs_net_volume
FROM members
