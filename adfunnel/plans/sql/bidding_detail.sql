WITH bids AS (
SELECT release_req_id, release_session, release_status, device_num, device_type, sources, channels,
       json_extract_string(j, '$.bidding_type') AS bidding_type,
       json_extract_string(j, '$.bidding_status') AS bidding_status,
       json_extract_string(j, '$.bidding_price') AS bidding_price,
       json_extract_string(j, '$.aid') AS aid,
       ct, bdp_day
FROM (SELECT *, CASE WHEN json_valid(exts) THEN exts END AS j FROM ods_release_session WHERE release_status = '02') AS s
)
SELECT release_session, release_status, device_num, device_type, sources, channels, bidding_type, bidding_price, bidding_price AS cost_price, '1' AS bidding_result, aid, ct, bdp_day
FROM bids WHERE bidding_type = 'PMP'
UNION ALL
SELECT b.release_session, b.release_status, b.device_num, b.device_type, b.sources, b.channels,
       b.bidding_type, b.bidding_price,
       CASE WHEN w.bidding_price IS NOT NULL THEN w.bidding_price ELSE '0' END AS cost_price,
       CASE WHEN w.bidding_price IS NOT NULL THEN '1' ELSE '0' END AS bidding_result,
       b.aid, b.ct, b.bdp_day
FROM bids b
LEFT JOIN (SELECT bdp_day, release_session, bidding_price FROM bids
           WHERE bidding_type = 'RTB' AND bidding_status = '02' AND bidding_price IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY bdp_day, release_session
                                      ORDER BY ct * CASE WHEN abs(ct) < 100000000000 THEN 1000 ELSE 1 END DESC NULLS LAST,
                                               bidding_price DESC) = 1) w
  ON b.bdp_day = w.bdp_day AND b.release_session = w.release_session
WHERE b.bidding_type = 'RTB' AND b.bidding_status = '01'
