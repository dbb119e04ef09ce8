WITH devices AS (
SELECT sources, bdp_day,
       count(DISTINCT device_num) FILTER (release_status = '01') AS targeted_devices,
       count(DISTINCT device_num) FILTER (release_status = '02') AS bid_devices,
       count(DISTINCT device_num) FILTER (release_status = '03') AS exposed_devices,
       count(DISTINCT device_num) FILTER (release_status = '04') AS clicked_devices,
       count(DISTINCT device_num) FILTER (release_status = '05') AS arrived_devices,
       count(DISTINCT device_num) FILTER (release_status = '06') AS registered_devices
FROM ods_release_session
WHERE release_status IN ('01', '02', '03', '04', '05', '06') AND device_num IS NOT NULL
GROUP BY bdp_day, sources
)
SELECT sources, targeted_devices, bid_devices, exposed_devices, clicked_devices, arrived_devices, registered_devices,
       bid_devices / nullif(targeted_devices, 0) AS bid_rate,
       exposed_devices / nullif(bid_devices, 0) AS exposed_rate,
       clicked_devices / nullif(exposed_devices, 0) AS clicked_rate,
       arrived_devices / nullif(clicked_devices, 0) AS arrived_rate,
       registered_devices / nullif(arrived_devices, 0) AS registered_rate,
       bdp_day
FROM devices
