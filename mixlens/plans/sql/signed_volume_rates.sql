-- Each code's share of its combination's signed net volume; 0 when undefined.
WITH population AS ({report_population}),
user_sets AS (
    SELECT user_key, string_agg(CAST(code AS VARCHAR), '/' ORDER BY code) AS combination
    FROM (SELECT DISTINCT user_key, code FROM population)
    GROUP BY user_key
),
per_code AS (
    SELECT s.combination, p.code, sum(p.amount) AS v_f
    FROM population p JOIN user_sets s USING (user_key)
    GROUP BY 1, 2
),
per_combination AS (
    SELECT s.combination, sum(p.amount) AS v
    FROM population p JOIN user_sets s USING (user_key)
    GROUP BY 1
)
SELECT '{month_key}' AS month_key, c.combination, c.code,
       CASE WHEN t.v IS NULL OR t.v = 0 OR c.v_f IS NULL THEN 0.0
            ELSE CAST(c.v_f AS DOUBLE) / CAST(t.v AS DOUBLE) END AS signed_rate
FROM per_code c JOIN per_combination t USING (combination)
