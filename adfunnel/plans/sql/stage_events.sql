SELECT * FROM ods_release_session WHERE release_status = '05'
