-- Ledger users in [{start}, {end}) whose non-null raw types are exactly {{18}}, or exactly {{9, 21}}.
WITH types AS (
    SELECT user_key,
           count(DISTINCT feature_type) AS type_count,
           bool_or(feature_type = 18) AS has_18,
           bool_or(feature_type = 9) AS has_9,
           bool_or(feature_type = 21) AS has_21
    FROM ledger_entries
    WHERE created_at >= TIMESTAMP '{start}' AND created_at < TIMESTAMP '{end}'
      AND user_key IS NOT NULL AND feature_type IS NOT NULL
    GROUP BY user_key
)
SELECT 'only_18' AS variant, count(*) FILTER (WHERE has_18 AND type_count = 1) AS user_count FROM types
UNION ALL
SELECT 'only_9_21', count(*) FILTER (WHERE has_9 AND has_21 AND type_count = 2) FROM types
