SELECT release_req_id, release_status,
       json_extract_string(j, '$.idcard') AS idcard, json_extract_string(j, '$.area_code') AS area_code,
       json_extract_string(j, '$.longitude') AS longitude, json_extract_string(j, '$.latitude') AS latitude,
       json_extract_string(j, '$.matter_id') AS matter_id, json_extract_string(j, '$.model_code') AS model_code,
       json_extract_string(j, '$.model_version') AS model_version, json_extract_string(j, '$.aid') AS aid,
       json_extract_string(j, '$.bidding_type') AS bidding_type,
       json_extract_string(j, '$.bidding_status') AS bidding_status,
       json_extract_string(j, '$.bidding_price') AS bidding_price,
       json_extract_string(j, '$.user_register') AS user_register, bdp_day
FROM (SELECT *, CASE WHEN json_valid(exts) THEN exts END AS j FROM ods_release_session) s
