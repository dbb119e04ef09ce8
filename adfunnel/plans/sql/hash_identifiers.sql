SELECT sha256(user_id) AS user_id, release_session, release_status, sha256(device_num) AS device_num,
       device_type, sources, channels, ctime, bdp_day
FROM (SELECT CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.user_register') END AS user_id,
       release_session, release_status, device_num, device_type, sources, channels, ct AS ctime, bdp_day
FROM ods_release_session WHERE release_status = '06') u
