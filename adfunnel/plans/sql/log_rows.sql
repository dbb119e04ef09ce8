SELECT release_req_id, release_session, release_status, device_num, device_type, sources, channels, exts, ct, bdp_day
FROM ods_release_session
