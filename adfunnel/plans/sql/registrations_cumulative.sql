WITH users AS (
SELECT CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.user_register') END AS user_id,
       release_session, release_status, device_num, device_type, sources, channels, ct AS ctime, bdp_day
FROM ods_release_session WHERE release_status = '06'
), daily AS (
SELECT bdp_day, device_type, sources, channels, count(*) AS n FROM users GROUP BY ALL
), groups AS (
SELECT device_type, sources, channels, min(bdp_day) AS first_day FROM daily GROUP BY ALL
), spine AS (
SELECT g.device_type, g.sources, g.channels, strftime(d.d, '%Y%m%d') AS bdp_day
FROM groups g, (SELECT max(bdp_day) AS last_day FROM daily) l,
     LATERAL (SELECT unnest(generate_series(strptime(g.first_day, '%Y%m%d'), strptime(l.last_day, '%Y%m%d'),
                                            INTERVAL 1 DAY)) AS d) d
)
SELECT CASE s.device_type WHEN '1' THEN 'android' WHEN '2' THEN 'iOS' ELSE 'other' END AS platform, s.sources, s.channels,
       CAST((SELECT coalesce(sum(x.n), 0) FROM daily x
             WHERE x.device_type IS NOT DISTINCT FROM s.device_type AND x.sources IS NOT DISTINCT FROM s.sources
               AND x.channels IS NOT DISTINCT FROM s.channels AND x.bdp_day <= s.bdp_day) AS BIGINT) AS register_count,
       s.bdp_day
FROM spine s
