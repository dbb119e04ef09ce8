SELECT release_req_id, release_session, release_status,
       upper(coalesce(regexp_replace(device_num, '[ \t\n\x0B\f\r]+', '', 'g'), '')) AS device_num,
       coalesce(regexp_replace(device_type, '[ \t\n\x0B\f\r]+', '', 'g'), '') AS device_type,
       lower(coalesce(regexp_replace(sources, '[ \t\n\x0B\f\r]+', '', 'g'), '')) AS sources,
       lower(coalesce(regexp_replace(channels, '[ \t\n\x0B\f\r]+', '', 'g'), '')) AS channels,
       bdp_day
FROM ods_release_session
