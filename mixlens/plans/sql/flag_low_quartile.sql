-- Combinations whose user count is at or below the month's linearly interpolated first quartile.
WITH counts AS ({combination_user_counts}),
cut AS (SELECT quantile_cont(user_count, 0.25) AS q1 FROM counts)
SELECT '{month_key}' AS month_key, combination, user_count, cut.q1,
       CASE WHEN user_count <= cut.q1 THEN 1 ELSE 0 END AS is_low
FROM counts, cut
