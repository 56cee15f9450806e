-- Distinct users and rows per calendar day and code of the report population.
SELECT CAST(created_at AS DATE) AS day, code,
       count(DISTINCT user_key) AS user_count,
       count(*) AS tx_count
FROM ({report_population})
GROUP BY 1, 2
