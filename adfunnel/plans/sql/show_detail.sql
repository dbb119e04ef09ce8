SELECT release_session, release_status, device_num, device_type, sources, channels, ct, bdp_day FROM ods_release_session WHERE release_status = '03'
