SELECT release_req_id, release_status, ct, bdp_day,
       CASE WHEN ct <= 0 THEN ''
            WHEN hour(make_timestamp(ct * CASE WHEN abs(ct) < 100000000000 THEN 1000000 ELSE 1000 END)) BETWEEN 0 AND 6 THEN '0'
            WHEN hour(make_timestamp(ct * CASE WHEN abs(ct) < 100000000000 THEN 1000000 ELSE 1000 END)) BETWEEN 7 AND 10 THEN '1'
            WHEN hour(make_timestamp(ct * CASE WHEN abs(ct) < 100000000000 THEN 1000000 ELSE 1000 END)) BETWEEN 11 AND 13 THEN '2'
            WHEN hour(make_timestamp(ct * CASE WHEN abs(ct) < 100000000000 THEN 1000000 ELSE 1000 END)) BETWEEN 14 AND 18 THEN '3'
            WHEN hour(make_timestamp(ct * CASE WHEN abs(ct) < 100000000000 THEN 1000000 ELSE 1000 END)) BETWEEN 19 AND 23 THEN '4'
       END AS day_part
FROM ods_release_session
