-- Each combination of each month from the rows loaded before the month closed, and from all rows.
WITH closed_sets AS (
    SELECT month_key, user_key, string_agg(CAST(code AS VARCHAR), '/' ORDER BY code) AS combination, sum(n) AS n, sum(volume) AS volume
    FROM (SELECT strftime(created_at, '%Y%m') AS month_key, user_key, code, count(*) AS n, sum(abs(amount)) AS volume
          FROM ({closed_rows}) GROUP BY 1, 2, 3)
    GROUP BY 1, 2
),
current_sets AS (
    SELECT month_key, user_key, string_agg(CAST(code AS VARCHAR), '/' ORDER BY code) AS combination, sum(n) AS n, sum(volume) AS volume
    FROM (SELECT strftime(created_at, '%Y%m') AS month_key, user_key, code, count(*) AS n, sum(abs(amount)) AS volume
          FROM ({all_rows}) GROUP BY 1, 2, 3)
    GROUP BY 1, 2
),
closed AS (SELECT month_key, combination, count(*) AS users, sum(n) AS n, round(sum(volume), 2) AS volume FROM closed_sets GROUP BY 1, 2),
current AS (SELECT month_key, combination, count(*) AS users, sum(n) AS n, round(sum(volume), 2) AS volume FROM current_sets GROUP BY 1, 2)
SELECT month_key, combination,
       a.users AS closed_user_count, b.users AS current_user_count,
       CAST(a.n AS BIGINT) AS closed_tx_count, CAST(b.n AS BIGINT) AS current_tx_count,
       a.volume AS closed_abs_volume, b.volume AS current_abs_volume,
       a.users IS DISTINCT FROM b.users OR a.n IS DISTINCT FROM b.n OR a.volume IS DISTINCT FROM b.volume AS changed
FROM closed a FULL JOIN current b USING (month_key, combination)
