-- Totals of archive users whose distinct raw types in [{start}, {end}) are exactly {types}.
WITH window_rows AS (
    SELECT user_key, feature_type, amount
    FROM ledger_archive
    WHERE created_at >= TIMESTAMP '{start}' AND created_at < TIMESTAMP '{end}' AND user_key IS NOT NULL
),
members AS (
    SELECT user_key
    FROM window_rows
    WHERE feature_type IS NOT NULL
    GROUP BY user_key
    HAVING count(DISTINCT feature_type) = {type_count}
       AND count(DISTINCT feature_type) FILTER (WHERE feature_type IN ({types})) = {type_count}
)
SELECT '{month_key}' AS month_key,
       count(DISTINCT w.user_key) AS user_count,
       count(w.user_key) AS tx_count,
       sum(w.amount) AS net_volume,
       sum(abs(w.amount)) AS abs_volume
FROM members m JOIN window_rows w ON w.user_key = m.user_key AND w.feature_type IN ({types})
