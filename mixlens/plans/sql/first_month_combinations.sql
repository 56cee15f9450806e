-- Combinations that users take up in their sign-up month, for months {first} to {last}.
SELECT u.month_key, u.combination, count(*) AS new_users
FROM ({user_month_combinations}) u
JOIN app_users a ON a.user_key = u.user_key AND strftime(a.registered_at, '%Y%m') = u.month_key
WHERE u.month_key BETWEEN '{first}' AND '{last}'
GROUP BY 1, 2
