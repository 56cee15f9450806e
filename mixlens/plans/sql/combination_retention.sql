-- Per month from {first} to the month before {last} and combination: users, users active the
-- next month, and their ratio.
WITH users AS (
    SELECT month_key, user_key, combination
    FROM ({user_month_combinations})
    WHERE month_key BETWEEN '{first}' AND '{last}'
)
SELECT a.month_key, a.combination, count(*) AS user_count, count(b.user_key) AS retained,
       count(b.user_key) / count(*) AS retention_rate
FROM users a
LEFT JOIN users b
  ON b.user_key = a.user_key
 AND b.month_key = strftime(strptime(a.month_key, '%Y%m') + INTERVAL 1 MONTH, '%Y%m')
WHERE a.month_key < '{last}'
GROUP BY 1, 2
