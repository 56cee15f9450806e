-- Active users of the report population none of whose codes lies outside {codes}.
SELECT user_key
FROM ({report_population})
GROUP BY user_key
HAVING count(*) FILTER (WHERE code NOT IN ({codes})) = 0
