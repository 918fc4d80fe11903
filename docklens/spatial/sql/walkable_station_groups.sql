-- Everything that each station reaches by walks of up to 500 m.
-- uses: located_stations, station_distances
WITH RECURSIVE reach(station_id, reached) AS (
    SELECT station_id, station_id FROM located_stations
    UNION
    SELECT reach.station_id, other_id FROM reach JOIN station_distances AS d ON d.station_id = reached AND distance_m <= 500
)
SELECT reach.station_id, min(reached) AS group_id, count(*) AS group_stations,
       sum(if(capacity > 0, capacity, 0))::BIGINT AS group_capacity
FROM reach
JOIN located_stations AS s ON s.station_id = reached
GROUP BY ALL
