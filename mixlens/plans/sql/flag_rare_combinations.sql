-- Combinations held by at most {threshold} of the month's active users (exact comparison).
WITH counts AS ({combination_user_counts})
SELECT '{month_key}' AS month_key, combination, user_count,
       CASE WHEN CAST(user_count AS DECIMAL(38, 10)) <= {threshold} * (SELECT sum(user_count) FROM counts)
            THEN 1 ELSE 0 END AS is_rare
FROM counts
