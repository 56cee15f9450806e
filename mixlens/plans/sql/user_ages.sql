-- Each account's age at {at} and whether it counts toward average age.
SELECT user_key,
       CASE WHEN eligible = 1 THEN 1 ELSE 0 END AS eligible,
       CASE WHEN eligible = 1 THEN age_days END AS age_days,
       CASE WHEN eligible = 1 THEN age_days / 365.25 END AS age_years
FROM (
    SELECT user_key,
           CASE WHEN user_type IS NOT NULL AND user_type <> 0
                     AND date_of_birth IS NOT NULL AND date_of_birth < DATE '{at}' THEN 1 ELSE 0 END AS eligible,
           CAST(date_diff('day', date_of_birth, DATE '{at}') AS INTEGER) AS age_days
    FROM app_users
)
