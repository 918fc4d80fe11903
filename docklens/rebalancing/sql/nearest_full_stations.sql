-- The three nearest critically full stations of each critically empty station-hour.
-- uses: rated_hours, station_distances
SELECT a.station_id, a.hour_ts,
       (row_number() OVER (PARTITION BY a.station_id, a.hour_ts ORDER BY distance_m, other_id))::INTEGER AS donor_rank,
       other_id AS donor_station_id, distance_m, b.available_bikes AS donor_bikes
FROM rated_hours AS a
JOIN station_distances AS d ON d.station_id = a.station_id
JOIN rated_hours AS b ON b.station_id = other_id AND b.hour_ts = a.hour_ts
WHERE a.station_status = 'Critical Empty' AND b.station_status = 'Critical Full'
QUALIFY donor_rank <= 3
