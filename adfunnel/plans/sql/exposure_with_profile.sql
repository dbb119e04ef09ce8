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
SELECT s.release_session, s.release_status, s.device_num, s.device_type, s.sources, s.channels,
       c.idcard, c.age, c.gender, c.area_code, c.longitude, c.latitude, c.matter_id, c.model_code,
       c.model_version, c.aid, s.ct, s.bdp_day
FROM (SELECT * FROM ods_release_session WHERE release_status = '03') s
LEFT JOIN (SELECT * FROM customers
           QUALIFY row_number() OVER (PARTITION BY bdp_day, release_session
                                      ORDER BY ct * CASE WHEN abs(ct) < 100000000000 THEN 1000 ELSE 1 END DESC NULLS LAST,
                                               idcard DESC NULLS LAST, area_code DESC NULLS LAST,
                                               longitude DESC NULLS LAST, latitude DESC NULLS LAST,
                                               matter_id DESC NULLS LAST, model_code DESC NULLS LAST,
                                               model_version DESC NULLS LAST, aid DESC NULLS LAST) = 1) c
  ON s.bdp_day = c.bdp_day AND s.release_session = c.release_session
