-- Where the full fact differs from the incrementally built one.
-- uses: fct_hourly_incremental, fct_station_status_hourly
SELECT *
FROM (
    SELECT station_id, hour_ts, if(a.station_id_hour_ts IS NULL, 'added', 'changed') AS change_type,
           a.avg_bikes_available AS old_bikes, b.avg_bikes_available AS new_bikes,
           a.avg_docks_available AS old_docks, b.avg_docks_available AS new_docks,
           a.last_reported_ts AS old_last_reported, b.last_reported_ts AS new_last_reported
    FROM fct_station_status_hourly AS b
    LEFT JOIN fct_hourly_incremental AS a USING (station_id, hour_ts)
)
WHERE change_type = 'added'
   OR old_last_reported IS DISTINCT FROM new_last_reported
   OR coalesce(abs(old_bikes - new_bikes) > 1e-9, old_bikes IS DISTINCT FROM new_bikes)
   OR coalesce(abs(old_docks - new_docks) > 1e-9, old_docks IS DISTINCT FROM new_docks)
