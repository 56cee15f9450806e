-- Each user's volume of a code in a month and in the month before, told apart by whether the user was active in both.
WITH used AS (
    SELECT date_trunc('month', created_at) AS month, user_key, code, coalesce(sum(abs(amount)), 0) AS volume
    FROM ({report_population}) GROUP BY 1, 2, 3
),
active AS (SELECT DISTINCT month, user_key FROM used),
pairs AS (
    SELECT coalesce(n.month, b.month + INTERVAL 1 MONTH) AS month, coalesce(n.user_key, b.user_key) AS user_key,
           coalesce(n.code, b.code) AS code, n.volume AS now, b.volume AS before
    FROM used n FULL JOIN used b ON n.month = b.month + INTERVAL 1 MONTH AND n.user_key = b.user_key AND n.code = b.code
),
marked AS (
    SELECT p.*, a.user_key IS NOT NULL AS is_active, w.user_key IS NOT NULL AS was_active
    FROM pairs p
    LEFT JOIN active a ON a.month = p.month AND a.user_key = p.user_key
    LEFT JOIN active w ON w.month = p.month - INTERVAL 1 MONTH AND w.user_key = p.user_key
)
SELECT strftime(month, '%Y%m') AS month_key, code,
       coalesce(sum(before), 0) AS prev_volume,
       coalesce(sum(now) FILTER (before IS NULL AND NOT was_active), 0) AS arrived_volume,
       coalesce(sum(now) FILTER (before IS NULL AND was_active), 0) AS adopted_volume,
       coalesce(sum(now - before), 0) AS continued_change,
       coalesce(sum(before) FILTER (now IS NULL AND is_active), 0) AS dropped_volume,
       coalesce(sum(before) FILTER (now IS NULL AND NOT is_active), 0) AS departed_volume,
       coalesce(sum(now), 0) AS volume
FROM marked WHERE month > TIMESTAMP '{start}' AND month < TIMESTAMP '{end}' GROUP BY 1, 2
