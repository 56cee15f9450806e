-- Each combination linked to every present combination with exactly one of its codes removed.
WITH codes AS ({combination_codes}),
parents AS (
    SELECT a.combination, d.code AS dropped_code,
           coalesce(string_agg(CAST(a.code AS VARCHAR), '/' ORDER BY a.code) FILTER (WHERE a.code <> d.code), '') AS parent
    FROM codes a
    JOIN codes d ON d.combination = a.combination
    GROUP BY a.combination, d.code
)
SELECT '{month_key}' AS month_key, p.combination, p.parent, p.dropped_code
FROM parents p
WHERE p.parent IN (SELECT combination FROM codes)
