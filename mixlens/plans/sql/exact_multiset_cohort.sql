-- Ledger users of [{start}, {end}) whose non-null codes, repeats kept and sorted, read
-- '{codes}': their user count, net amount and rows.
WITH window_rows AS ({ledger_check_codes}),
members AS (
    SELECT user_key, sum(amount) AS net, count(*) AS tx
    FROM window_rows
    WHERE user_key IS NOT NULL
    GROUP BY user_key
    HAVING coalesce(string_agg(CAST(code AS VARCHAR), '/' ORDER BY code), '') = '{codes}'
)
SELECT count(*) AS user_count, sum(net) AS net_volume, CAST(coalesce(sum(tx), 0) AS BIGINT) AS tx_count
FROM members
