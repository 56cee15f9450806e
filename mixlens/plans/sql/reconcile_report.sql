-- The stored report of one window against totals recomputed from its rows, per combination,
-- with 'match', 'mismatch' (null equals null), 'missing_stored' or 'missing_raw'.
WITH stored AS (
    SELECT month_key, combination, user_count, tx_count, net_volume, abs_volume FROM ({combination_report})
),
population AS ({report_population}),
user_sets AS (
    SELECT user_key, string_agg(CAST(code AS VARCHAR), '/' ORDER BY code) AS combination
    FROM (SELECT DISTINCT user_key, code FROM population)
    GROUP BY user_key
),
raw AS (
    SELECT '{month_key}' AS month_key, s.combination, count(DISTINCT p.user_key) AS user_count, count(*) AS tx_count,
           CAST(round(sum(p.amount), 2) AS DECIMAL(15, 2)) AS net_volume,
           CAST(round(sum(abs(p.amount)), 2) AS DECIMAL(15, 2)) AS abs_volume
    FROM population p JOIN user_sets s USING (user_key)
    GROUP BY s.combination
)
SELECT coalesce(s.month_key, r.month_key) AS month_key, coalesce(s.combination, r.combination) AS combination,
       s.user_count AS stored_user_count, r.user_count AS raw_user_count,
       s.tx_count AS stored_tx_count, r.tx_count AS raw_tx_count,
       s.net_volume AS stored_net_volume, r.net_volume AS raw_net_volume,
       s.abs_volume AS stored_abs_volume, r.abs_volume AS raw_abs_volume,
       CASE WHEN s.combination IS NULL THEN 'missing_stored'
            WHEN r.combination IS NULL THEN 'missing_raw'
            WHEN s.user_count IS DISTINCT FROM r.user_count OR s.tx_count IS DISTINCT FROM r.tx_count
              OR s.net_volume IS DISTINCT FROM r.net_volume OR s.abs_volume IS DISTINCT FROM r.abs_volume
            THEN 'mismatch' ELSE 'match' END AS status
FROM stored s
FULL JOIN raw r ON r.month_key = s.month_key AND r.combination = s.combination
