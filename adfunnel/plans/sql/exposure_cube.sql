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
), exposures AS (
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
FROM (SELECT *, CASE WHEN json_valid(exts) THEN exts END AS j FROM ods_release_session WHERE release_status = '03') AS s
), kept AS (
SELECT e.*, CASE WHEN e.age BETWEEN 1 AND 17 THEN '1' WHEN e.age BETWEEN 18 AND 25 THEN '2'
            WHEN e.age BETWEEN 26 AND 35 THEN '3' WHEN e.age BETWEEN 36 AND 45 THEN '4'
            WHEN e.age BETWEEN 46 AND 100 THEN '5' ELSE '' END AS age_range
FROM exposures e
WHERE EXISTS (SELECT 1 FROM customers c WHERE c.bdp_day = e.bdp_day AND c.sources = e.sources
              AND c.channels = e.channels AND c.device_type = e.device_type)
), reach AS (
SELECT sources, channels, device_type, age_range, gender, area_code, count(DISTINCT device_num) AS exposure_count, CAST(GROUPING(sources, channels, device_type, age_range, gender, area_code) AS BIGINT) AS grouping_id, bdp_day
FROM kept GROUP BY bdp_day, CUBE(sources, channels, device_type, age_range, gender, area_code)
), audience AS (
SELECT sources, channels, device_type, age_range, gender, area_code, count(DISTINCT device_num) AS user_count, count(release_session) AS total_count,
       CAST(GROUPING(sources, channels, device_type, age_range, gender, area_code) AS BIGINT) AS grouping_id, bdp_day
FROM (SELECT *, CASE WHEN age BETWEEN 1 AND 17 THEN '1' WHEN age BETWEEN 18 AND 25 THEN '2'
            WHEN age BETWEEN 26 AND 35 THEN '3' WHEN age BETWEEN 36 AND 45 THEN '4'
            WHEN age BETWEEN 46 AND 100 THEN '5' ELSE '' END AS age_range FROM customers) c
GROUP BY bdp_day, CUBE(sources, channels, device_type, age_range, gender, area_code)
)
SELECT r.sources, r.channels, r.device_type, r.age_range, r.gender, r.area_code, r.exposure_count,
       CAST(r.exposure_count AS DOUBLE) / NULLIF(a.user_count, 0) AS exposure_rates, r.grouping_id, r.bdp_day
FROM reach r
LEFT JOIN audience a ON r.bdp_day = a.bdp_day AND r.grouping_id = a.grouping_id
  AND r.sources IS NOT DISTINCT FROM a.sources AND r.channels IS NOT DISTINCT FROM a.channels
  AND r.device_type IS NOT DISTINCT FROM a.device_type AND r.age_range IS NOT DISTINCT FROM a.age_range
  AND r.gender IS NOT DISTINCT FROM a.gender AND r.area_code IS NOT DISTINCT FROM a.area_code
