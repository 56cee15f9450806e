-- Archive users with exactly {n} distinct non-null raw types in [{start}, {end}).
SELECT user_key, count(DISTINCT feature_type) AS feature_count
FROM ledger_archive
WHERE created_at >= TIMESTAMP '{start}' AND created_at < TIMESTAMP '{end}' AND user_key IS NOT NULL
GROUP BY user_key
HAVING count(DISTINCT feature_type) = {n}
