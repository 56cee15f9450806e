-- Users per combination and month, against the previous month, for months after {first} up to {last}.
WITH counts AS (
    SELECT month_key, combination, count(*) AS user_count
    FROM ({user_month_combinations})
    WHERE month_key BETWEEN '{first}' AND '{last}'
    GROUP BY 1, 2
)
SELECT c.month_key, c.combination, c.user_count, p.user_count AS prev_user_count,
       (c.user_count - p.user_count) / p.user_count AS change
FROM counts c
LEFT JOIN counts p
  ON p.combination = c.combination
 AND p.month_key = strftime(strptime(c.month_key, '%Y%m') - INTERVAL 1 MONTH, '%Y%m')
WHERE c.month_key > '{first}'
