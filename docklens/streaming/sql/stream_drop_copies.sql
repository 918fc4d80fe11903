-- Each status row once.
SELECT DISTINCT * FROM raw_station_status
