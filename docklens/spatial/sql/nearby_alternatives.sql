-- The stations within 500 m of each critical station-hour.
-- uses: rated_hours, station_distances
SELECT a.station_id, a.hour_ts, a.station_status, count(*) FILTER (other_id <> a.station_id) AS neighbours,
       count(*) FILTER (b.station_status <> a.station_status) AS alternatives,
       min(distance_m) FILTER (b.station_status <> a.station_status) AS nearest_alternative_m,
       alternatives = 0 AS stranded
FROM rated_hours AS a
JOIN station_distances AS d ON d.station_id = a.station_id AND distance_m <= 500
JOIN rated_hours AS b ON b.station_id = other_id AND b.hour_ts = a.hour_ts
WHERE a.station_status <> 'Normal'
GROUP BY a.station_id, a.hour_ts, a.station_status
