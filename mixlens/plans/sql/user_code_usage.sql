-- Per (user, code) usage of the report population.
SELECT user_key, code,
       count(*) AS tx_count,
       sum(amount) AS net_volume,
       sum(abs(amount)) AS abs_volume,
       sum(resulting_balance) AS balance_sum,
       count(resulting_balance) AS balance_count
FROM ({report_population})
GROUP BY user_key, code
