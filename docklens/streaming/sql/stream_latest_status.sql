-- Each station's newest row.
SELECT station_id, record_id, fetched_at, num_bikes_available, num_docks_available, is_installed, is_renting,
       is_returning, last_reported, count(*) OVER (PARTITION BY station_id) AS rows_seen
FROM raw_station_status
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, record_id DESC) = 1
