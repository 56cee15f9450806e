-- The mean share, over a user's codes, of those codes' users who also use a code that the user lacks.
WITH used AS (SELECT DISTINCT user_key, code FROM ({report_population})),
both_codes AS (SELECT a.code AS own, f.code, count(*) AS n FROM used a JOIN used f USING (user_key) GROUP BY 1, 2),
shares AS (SELECT b.own, b.code, CAST(b.n AS DOUBLE) / o.n AS share FROM both_codes b JOIN both_codes o ON o.own = b.own AND o.code = b.own),
sizes AS (SELECT user_key, count(*) AS n FROM used GROUP BY 1),
scores AS (
    SELECT u.user_key, s.code, round(sum(s.share) / any_value(z.n), 9) AS score
    FROM used u JOIN shares s ON s.own = u.code JOIN sizes z ON z.user_key = u.user_key
    WHERE s.code NOT IN ({never})
    GROUP BY 1, 2
),
ranked AS (
    SELECT s.user_key, s.code, s.score, row_number() OVER (PARTITION BY s.user_key ORDER BY s.score DESC, s.code) AS position
    FROM scores s ANTI JOIN used u ON u.user_key = s.user_key AND u.code = s.code
    WHERE s.score > 0
)
SELECT user_key, position, code, score FROM ranked WHERE position <= 3
