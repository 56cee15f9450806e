-- Coded rows kept by the code list {codes}, and the rows with another non-null code.
WITH coded AS ({coded_rows})
SELECT 'keep' AS mode, count(*) AS tx_count, count(DISTINCT user_key) AS user_count,
       sum(abs(amount)) AS abs_volume
FROM coded WHERE code IN ({codes})
UNION ALL
SELECT 'drop', count(*), count(DISTINCT user_key), sum(abs(amount))
FROM coded WHERE code IS NOT NULL AND code NOT IN ({codes})
