-- Each (user, code) row count as a share of all rows of the report population.
WITH population AS ({report_population})
SELECT user_key, code, count(*) AS tx_count,
       count(*) / (SELECT count(*) FROM population) AS proportion
FROM population
GROUP BY user_key, code
