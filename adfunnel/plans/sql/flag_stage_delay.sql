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
SELECT * , CAST(sign(c_ct * CASE WHEN abs(c_ct) < 100000000000 THEN 1000 ELSE 1 END
                 - s_ct * CASE WHEN abs(s_ct) < 100000000000 THEN 1000 ELSE 1 END) AS INTEGER) AS stage_order,
       abs(datediff('minute', make_timestamp(c_ct * CASE WHEN abs(c_ct) < 100000000000 THEN 1000000 ELSE 1000 END), make_timestamp(s_ct * CASE WHEN abs(s_ct) < 100000000000 THEN 1000000 ELSE 1000 END))) >= 30 AS over_limit
FROM (
SELECT c.release_session, c.release_status AS c_status, s.device_num, s.device_type, s.sources, s.channels,
       c.idcard, c.ct AS c_ct, s.ct AS s_ct, c.bdp_day
FROM customers c
LEFT JOIN (SELECT * FROM ods_release_session WHERE release_status = '03'
           QUALIFY row_number() OVER (PARTITION BY bdp_day, release_session
                                      ORDER BY ct * CASE WHEN abs(ct) < 100000000000 THEN 1000 ELSE 1 END NULLS LAST,
                                               device_num DESC NULLS LAST, device_type DESC NULLS LAST,
                                               sources DESC NULLS LAST, channels DESC NULLS LAST,
                                               ct DESC NULLS LAST) = 1) s
  ON c.bdp_day = s.bdp_day AND c.release_session = s.release_session
) t
