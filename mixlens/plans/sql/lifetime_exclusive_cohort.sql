-- Window totals of archive users with a type-8 row in [{start}, {end}), a type-3 row at any
-- time, and no row of another non-null type at any time.
WITH archive AS (
    SELECT user_key, feature_type, amount,
           created_at >= TIMESTAMP '{start}' AND created_at < TIMESTAMP '{end}' AS in_window
    FROM ledger_archive
    WHERE user_key IS NOT NULL
),
members AS (
    SELECT user_key FROM archive
    GROUP BY user_key
    HAVING bool_or(in_window AND feature_type = 8)
       AND bool_or(feature_type = 3)
       AND NOT coalesce(bool_or(feature_type IS NOT NULL AND feature_type NOT IN (3, 8)), false)
)
SELECT count(DISTINCT a.user_key) AS user_count, count(a.user_key) AS tx_count,
       sum(a.amount) AS net_volume, sum(abs(a.amount)) AS abs_volume
FROM archive a JOIN members m USING (user_key)
WHERE a.in_window
