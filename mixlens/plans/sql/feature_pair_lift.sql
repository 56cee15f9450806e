-- Pairs of codes used by the same users: users of both, support and lift.
WITH user_codes AS (SELECT DISTINCT user_key, code FROM ({report_population})),
total AS (SELECT count(DISTINCT user_key) AS users FROM user_codes),
per_code AS (SELECT code, count(*) AS users FROM user_codes GROUP BY code)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS both_users,
       count(*) / any_value(total.users) AS support,
       count(*) * any_value(total.users) / (any_value(na.users) * any_value(nb.users)) AS lift
FROM user_codes a
JOIN user_codes b ON b.user_key = a.user_key AND a.code < b.code
JOIN per_code na ON na.code = a.code
JOIN per_code nb ON nb.code = b.code
CROSS JOIN total
GROUP BY a.code, b.code
