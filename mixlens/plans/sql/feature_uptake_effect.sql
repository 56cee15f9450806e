-- Every compared user meets every code; days with other codes are counted one by one.
WITH days AS (
    SELECT DISTINCT date_trunc('month', created_at) AS month, CAST(created_at AS DATE) AS day, user_key, code FROM ({report_population})
),
active AS (SELECT DISTINCT month, user_key FROM days),
first_use AS (SELECT user_key, code, min(month) AS first FROM days GROUP BY 1, 2),
compared AS (
    SELECT m.month, m.user_key, c.code, f.first
    FROM active m JOIN active p ON p.user_key = m.user_key AND p.month = m.month - INTERVAL 1 MONTH
    CROSS JOIN (SELECT DISTINCT code FROM days) c
    LEFT JOIN first_use f ON f.user_key = m.user_key AND f.code = c.code
    WHERE m.month < TIMESTAMP '{end}' - INTERVAL 1 MONTH AND (f.first IS NULL OR f.first >= m.month)
),
changes AS (
    SELECT c.month, c.user_key, c.code, coalesce(c.first = c.month, FALSE) AS adopts,
           count(DISTINCT d.day) FILTER (d.month > c.month) - count(DISTINCT d.day) FILTER (d.month < c.month) AS change
    FROM compared c LEFT JOIN days d ON d.user_key = c.user_key AND d.code <> c.code
      AND d.month IN (c.month - INTERVAL 1 MONTH, c.month + INTERVAL 1 MONTH)
    GROUP BY ALL
)
SELECT strftime(month, '%Y%m') AS month_key, code, count(*) FILTER (adopts) AS adopters, count(*) FILTER (NOT adopts) AS others,
       avg(change) FILTER (adopts) AS adopter_change, avg(change) FILTER (NOT adopts) AS other_change,
       avg(change) FILTER (adopts) - avg(change) FILTER (NOT adopts) AS effect
FROM changes GROUP BY 1, 2 HAVING count(*) FILTER (adopts) > 0
