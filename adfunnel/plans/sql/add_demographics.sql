SELECT release_req_id, release_status, idcard, bdp_day,
       CAST(nullif(greatest(TRY_CAST(substr(bdp_day, 1, 4) AS INTEGER) - year(CASE
            WHEN regexp_full_match(upper(trim(idcard)), '\d{17}[\dX]') THEN try_strptime(substr(trim(idcard), 7, 8), '%Y%m%d')
            WHEN regexp_full_match(trim(idcard), '\d{15}') THEN try_strptime('19' || substr(trim(idcard), 7, 6), '%Y%m%d')
       END), -1), -1) AS INTEGER) AS age,
       CAST(CAST(CASE WHEN regexp_full_match(upper(trim(idcard)), '\d{17}[\dX]') THEN substr(trim(idcard), 17, 1)
            WHEN regexp_full_match(trim(idcard), '\d{15}') THEN substr(trim(idcard), 15, 1) END AS INTEGER) % 2 AS VARCHAR) AS gender
FROM (SELECT release_req_id, release_status,
             CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.idcard') END AS idcard, bdp_day
      FROM ods_release_session WHERE release_status IN ('01', '03')) s
