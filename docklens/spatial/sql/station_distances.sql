-- Great-circle metres between located stations up to 2 km apart, in both directions and from each to itself.
-- uses: located_stations
SELECT a.station_id, b.station_id AS other_id,
       2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m
FROM located_stations AS a
JOIN located_stations AS b ON b.lat BETWEEN a.lat - 0.02 AND a.lat + 0.02
WHERE distance_m <= 2000
