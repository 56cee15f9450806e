-- The stored measures of combination '{combination}' in month {month_key}.
SELECT month_key, combination, user_count, tx_count, net_volume, abs_volume
FROM ({combination_report})
WHERE month_key = '{month_key}' AND combination = '{combination}'
