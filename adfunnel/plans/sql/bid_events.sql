SELECT release_req_id, release_session, release_status, device_num, device_type, sources, channels,
       json_extract_string(j, '$.bidding_type') AS bidding_type,
       json_extract_string(j, '$.bidding_status') AS bidding_status,
       json_extract_string(j, '$.bidding_price') AS bidding_price,
       json_extract_string(j, '$.aid') AS aid,
       ct, bdp_day
FROM (SELECT *, CASE WHEN json_valid(exts) THEN exts END AS j FROM ods_release_session WHERE release_status = '02') AS s
