-- Sets of one to three codes whose users (of all of them, others allowed) reach {min_support}
-- of the active users.
WITH user_codes AS (SELECT DISTINCT user_key, code FROM ({report_population})),
total AS (SELECT count(DISTINCT user_key) AS users FROM user_codes),
sets AS (
    SELECT user_key, [code] AS items FROM user_codes
    UNION ALL
    SELECT a.user_key, [a.code, b.code] FROM user_codes a
    JOIN user_codes b ON b.user_key = a.user_key AND a.code < b.code
    UNION ALL
    SELECT a.user_key, [a.code, b.code, c.code] FROM user_codes a
    JOIN user_codes b ON b.user_key = a.user_key AND a.code < b.code
    JOIN user_codes c ON c.user_key = a.user_key AND b.code < c.code
),
counted AS (
    SELECT items, count(*) AS support_users FROM sets GROUP BY items
)
SELECT array_to_string(list_transform(items, lambda x: CAST(x AS VARCHAR)), '/') AS itemset,
       CAST(len(items) AS INTEGER) AS size, support_users,
       support_users / (SELECT users FROM total) AS support
FROM counted
WHERE support_users >= {min_support} * (SELECT users FROM total)
