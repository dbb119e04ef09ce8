WITH customers AS (
SELECT release_session, release_status, device_num, device_type, sources, channels,
       json_extract_string(j, '$.idcard') AS idcard,
       CAST(nullif(greatest(TRY_CAST(substr(bdp_day, 1, 4) AS INTEGER) - year(CASE
            WHEN regexp_full_match(upper(trim(json_extract_string(j, '$.idcard'))), '\d{17}[\dX]') THEN try_strptime(substr(trim(json_extract_string(j, '$.idcard')), 7, 8), '%Y%m%d')
            WHEN regexp_full_match(trim(json_extract_string(j, '$.idcard')), '\d{15}') THEN try_strptime('19' || substr(trim(json_extract_string(j, '$.idcard')), 7, 6), '%Y%m%d')
       END), -1), -1) AS INTEGER) AS age,
       CAST(CAST(CASE WHEN regexp_full_match(upper(trim(json_extract_string(j, '$.idcard'))), '\d{17}[\dX]') THEN substr(trim(json_extract_string(j, '$.idcard')), 17, 1)
            WHEN regexp_full_match(trim(json_extract_string(j, '$.idcard')), '\d{15}') THEN substr(trim(json_extract_string(j, '$.idcard')), 15, 1) END AS INTEGER) % 2 AS VARCHAR) AS gender,
       json_extract_string(j, '$.area_code') AS area_code,
       json_extract_string(j, '$.longitude') AS longitude,
       json_extract_string(j, '$.latitude') AS latitude,
       json_extract_string(j, '$.matter_id') AS matter_id,
       json_extract_string(j, '$.model_code') AS model_code,
       json_extract_string(j, '$.model_version') AS model_version,
       json_extract_string(j, '$.aid') AS aid,
       ct, bdp_day
FROM (SELECT *, CASE WHEN json_valid(exts) THEN exts END AS j FROM ods_release_session WHERE release_status = '01') AS s
)
SELECT release_session, idcard, age, bdp_day, CASE WHEN age BETWEEN 1 AND 17 THEN '1' WHEN age BETWEEN 18 AND 25 THEN '2'
            WHEN age BETWEEN 26 AND 35 THEN '3' WHEN age BETWEEN 36 AND 45 THEN '4'
            WHEN age BETWEEN 46 AND 100 THEN '5' ELSE '' END AS age_range FROM customers
