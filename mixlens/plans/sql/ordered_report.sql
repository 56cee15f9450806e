-- The month's combinations in delivered order: most users first, ties by combination text.
SELECT '{month_key}' AS month_key, combination, user_count,
       row_number() OVER (ORDER BY user_count DESC, combination) AS row_order
FROM ({combination_user_counts})
