WITH parsed AS (
SELECT id, CASE WHEN regexp_full_match(reg_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(reg_time, '%Y-%m-%d %H:%M:%S') END AS reg_ts
FROM shop_user
)
SELECT id, reg_ts, strftime(reg_ts, '%Y%m%d') AS reg_day, CAST(hour(reg_ts) AS INTEGER) AS reg_hour FROM parsed
