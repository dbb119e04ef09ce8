WITH users AS (
SELECT CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.user_register') END AS user_id,
       release_session, release_status, device_num, device_type, sources, channels, ct AS ctime, bdp_day
FROM ods_release_session WHERE release_status = '06'
)
SELECT CASE device_type WHEN '1' THEN 'android' WHEN '2' THEN 'iOS' ELSE 'other' END AS platform, sources, channels, count(*) AS register_count, bdp_day
FROM users GROUP BY bdp_day, device_type, sources, channels
