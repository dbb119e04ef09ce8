SELECT release_req_id, violations, len(violations) = 0 AS is_valid, bdp_day
FROM (SELECT release_req_id, bdp_day,
             list_filter([
        CASE WHEN NOT coalesce((release_req_id IS NOT NULL AND release_req_id <> ''), false) THEN 'req_id_present' END,
        CASE WHEN NOT coalesce(((release_status IS NOT NULL AND release_status <> '') AND release_status IN ('00','01','02','03','04','05','06')), false) THEN 'status_known' END,
        CASE WHEN NOT coalesce((release_session IS NOT NULL AND release_session <> ''), false) THEN 'session_present' END,
        CASE WHEN NOT coalesce((device_num IS NOT NULL AND device_num <> ''), false) THEN 'device_present' END,
        CASE WHEN NOT coalesce(((device_type IS NOT NULL AND device_type <> '') AND device_type IN ('1','2','9')), false) THEN 'device_type_known' END,
        CASE WHEN NOT coalesce((sources IS NOT NULL AND sources <> ''), false) THEN 'source_present' END,
        CASE WHEN NOT coalesce(((channels IS NOT NULL AND channels <> '') AND contains(channels, 'ch')), false) THEN 'channel_known' END,
        CASE WHEN NOT coalesce(((bdp_day IS NOT NULL AND bdp_day <> '') AND regexp_full_match(bdp_day, '[0-9]+')), false) THEN 'day_digits' END
             ], lambda x: x IS NOT NULL) AS violations
      FROM ods_release_session) v
