SELECT release_session, device_num, sources, bdp_day FROM ods_release_session WHERE release_status = '01'
