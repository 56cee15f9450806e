-- Users of the report population who used every code in {codes}.
SELECT user_key
FROM ({report_population})
WHERE code IN ({codes})
GROUP BY user_key
HAVING count(DISTINCT code) = {code_count}
