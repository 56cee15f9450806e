-- Codes of the report population that have no display name in the feature catalog.
SELECT code, count(*) AS tx_count, count(DISTINCT user_key) AS user_count
FROM ({report_population})
WHERE code NOT IN (SELECT code FROM feature_catalog WHERE code IS NOT NULL)
GROUP BY code
