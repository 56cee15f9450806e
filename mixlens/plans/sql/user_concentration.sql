-- The {top} users with the largest absolute volume per month from {first} to {last}, and their share.
WITH users AS (
    SELECT month_key, user_key, abs_volume
    FROM ({user_month_combinations})
    WHERE month_key BETWEEN '{first}' AND '{last}'
),
ranked AS (
    SELECT month_key, user_key, abs_volume,
           row_number() OVER (PARTITION BY month_key ORDER BY abs_volume DESC NULLS LAST, user_key) AS position,
           sum(abs_volume) OVER (PARTITION BY month_key) AS total
    FROM users
)
SELECT month_key, CAST(position AS INTEGER) AS position, user_key, abs_volume,
       CAST(abs_volume AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM ranked
WHERE position <= {top}
