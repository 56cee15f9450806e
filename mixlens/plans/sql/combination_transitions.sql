-- How users of each combination in one month are spread over combinations the next month
-- ('inactive' when absent), for consecutive months from {first} to {last}.
WITH users AS (
    SELECT month_key, user_key, combination
    FROM ({user_month_combinations})
    WHERE month_key BETWEEN '{first}' AND '{last}'
)
SELECT a.month_key AS from_month, a.combination AS from_combination,
       coalesce(b.combination, 'inactive') AS to_combination, count(*) AS user_count
FROM users a
LEFT JOIN users b
  ON b.user_key = a.user_key
 AND b.month_key = strftime(strptime(a.month_key, '%Y%m') + INTERVAL 1 MONTH, '%Y%m')
WHERE a.month_key < '{last}'
GROUP BY 1, 2, 3
