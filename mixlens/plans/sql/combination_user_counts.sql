-- Users per exact code set of the report population.
SELECT combination, count(*) AS user_count
FROM (
    SELECT user_key, string_agg(CAST(code AS VARCHAR), '/' ORDER BY code) AS combination
    FROM (SELECT DISTINCT user_key, code FROM ({report_population}))
    GROUP BY user_key
)
GROUP BY combination
