SELECT release_req_id, ct, bdp_day,
       CASE WHEN ct > 0 THEN make_timestamp(ct * CASE WHEN abs(ct) < 100000000000 THEN 1000000 ELSE 1000 END) END AS event_ts,
       CASE WHEN ct > 0 THEN strftime(make_timestamp(ct * CASE WHEN abs(ct) < 100000000000 THEN 1000000 ELSE 1000 END), '%Y%m%d') END AS event_day,
       CASE WHEN ct > 0 THEN CAST(hour(make_timestamp(ct * CASE WHEN abs(ct) < 100000000000 THEN 1000000 ELSE 1000 END)) AS INTEGER) END AS event_hour
FROM ods_release_session
