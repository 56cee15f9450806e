-- Accounts by the first reason that decides whether they count toward average age.
SELECT reason, count(*) AS users
FROM (
    SELECT CASE
               WHEN user_type IS NULL THEN 'null_type'
               WHEN user_type = 0 THEN 'corporate'
               WHEN date_of_birth IS NULL THEN 'null_birth'
               WHEN date_of_birth = DATE '1900-01-01' THEN 'placeholder_birth'
               WHEN date_of_birth > CAST(registered_at AS DATE) THEN 'future_birth'
               ELSE 'eligible'
           END AS reason
    FROM app_users
)
GROUP BY reason
