SELECT bdp_day, device_num,
       CAST(sum(CASE release_status WHEN '01' THEN 1 WHEN '02' THEN 2 WHEN '03' THEN 2 WHEN '04' THEN 3
                                    WHEN '05' THEN 5 ELSE 0 END) AS BIGINT) AS score,
       count(*) AS action_count
FROM ods_release_session GROUP BY bdp_day, device_num
