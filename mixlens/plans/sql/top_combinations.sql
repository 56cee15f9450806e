-- The {k} best combinations by composite rank, ties by more users, then combination text.
SELECT month_key, combination, composite_rank, user_count,
       row_number() OVER (ORDER BY composite_rank, user_count DESC, combination) AS position
FROM ({combination_report})
ORDER BY position
LIMIT {k}
