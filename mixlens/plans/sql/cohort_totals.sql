-- Totals over every report row of the users who used every code in {codes}.
WITH population AS ({report_population}),
members AS (
    SELECT user_key FROM population WHERE code IN ({codes})
    GROUP BY user_key HAVING count(DISTINCT code) = {code_count}
)
SELECT count(DISTINCT p.user_key) AS user_count, count(p.user_key) AS tx_count,
       sum(p.amount) AS net_volume, sum(abs(p.amount)) AS abs_volume
FROM population p JOIN members m USING (user_key)
