-- Per hour, the critically empty stations that reach each other by walks of up to 500 m.
-- uses: rated_hours, station_distances
WITH RECURSIVE empties AS (
    SELECT hour_ts, station_id, capacity FROM rated_hours WHERE station_status = 'Critical Empty'
),
links AS (
    SELECT a.hour_ts, a.station_id, other_id
    FROM empties AS a
    JOIN station_distances AS d ON d.station_id = a.station_id AND distance_m <= 500
    JOIN empties AS b ON b.station_id = other_id AND b.hour_ts = a.hour_ts
),
reach(hour_ts, station_id, reached) AS (
    SELECT * FROM links
    UNION
    SELECT r.hour_ts, r.station_id, other_id FROM reach AS r JOIN links AS l ON l.hour_ts = r.hour_ts AND l.station_id = reached
)
SELECT hour_ts, zone_id, count(*) AS stations, sum(capacity)::BIGINT AS total_capacity
FROM (SELECT hour_ts, station_id, min(reached) AS zone_id FROM reach GROUP BY ALL)
JOIN empties USING (hour_ts, station_id)
GROUP BY ALL
HAVING stations > 1
