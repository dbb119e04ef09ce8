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
), bids AS (
SELECT release_req_id, release_session, release_status, device_num, device_type, sources, channels,
       json_extract_string(j, '$.bidding_type') AS bidding_type,
       json_extract_string(j, '$.bidding_status') AS bidding_status,
       json_extract_string(j, '$.bidding_price') AS bidding_price,
       json_extract_string(j, '$.aid') AS aid,
       ct, bdp_day
FROM (SELECT *, CASE WHEN json_valid(exts) THEN exts END AS j FROM ods_release_session WHERE release_status = '02') AS s
), settled AS (
SELECT release_session, release_status, device_num, device_type, sources, channels, bidding_type, bidding_price, bidding_price AS cost_price, '1' AS bidding_result, aid, ct, bdp_day
FROM bids WHERE bidding_type = 'PMP'
UNION
SELECT b.release_session, b.release_status, b.device_num, b.device_type, b.sources, b.channels,
       b.bidding_type, b.bidding_price,
       CASE WHEN w.bidding_price IS NOT NULL THEN w.bidding_price ELSE '0' END AS cost_price,
       CASE WHEN w.bidding_price IS NOT NULL THEN '1' ELSE '0' END AS bidding_result,
       b.aid, b.ct, b.bdp_day
FROM bids b
LEFT JOIN (SELECT bdp_day, release_session, bidding_price FROM bids
           WHERE bidding_type = 'RTB' AND bidding_status = '02' AND bidding_price IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY bdp_day, release_session
                                      ORDER BY ct * CASE WHEN abs(ct) < 100000000000 THEN 1000 ELSE 1 END DESC NULLS LAST,
                                               bidding_price DESC) = 1) w
  ON b.bdp_day = w.bdp_day AND b.release_session = w.release_session
WHERE b.bidding_type = 'RTB' AND b.bidding_status = '01'
)
SELECT 'customers' AS table_name, bdp_day, count(*) AS row_count FROM customers GROUP BY bdp_day
UNION ALL
SELECT 'exposures', bdp_day, count(*) FROM exposures GROUP BY bdp_day
UNION ALL
SELECT 'shows', bdp_day, count(*) FROM ods_release_session WHERE release_status = '03' GROUP BY bdp_day
UNION ALL
SELECT 'bids', bdp_day, count(*) FROM settled GROUP BY bdp_day
UNION ALL
SELECT 'registrations', bdp_day, count(*) FROM ods_release_session WHERE release_status = '06' GROUP BY bdp_day
UNION ALL
SELECT 'registered_users', bdp_day, count(*) FROM ods_release_session WHERE release_status = '06' GROUP BY bdp_day
