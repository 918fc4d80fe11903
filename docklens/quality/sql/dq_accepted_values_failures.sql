-- Service flags other than 0, 1 and null.
SELECT column_name, bad_value, record_id, station_id, fetched_at
FROM raw_station_status UNPIVOT (bad_value FOR column_name IN (is_installed, is_renting, is_returning))
WHERE bad_value NOT IN (0, 1)
