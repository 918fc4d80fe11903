-- Status rows with the first reason not to trust them.
-- uses: dim_station
SELECT record_id, station_id, fetched_at, num_bikes_available, num_docks_available, capacity,
       CASE WHEN dim_station.station_id IS NULL THEN 'unlisted_station'
            WHEN num_bikes_available + num_docks_available IS NULL THEN 'missing_count'
            WHEN least(num_bikes_available, num_docks_available) < 0 THEN 'negative_count'
            WHEN capacity > 0 AND num_bikes_available + num_docks_available > capacity THEN 'over_capacity'
            WHEN is_installed NOT IN (0, 1) OR is_renting NOT IN (0, 1) OR is_returning NOT IN (0, 1) THEN 'bad_flag'
       END AS reason
FROM raw_station_status
LEFT JOIN dim_station USING (station_id)
WHERE reason IS NOT NULL
