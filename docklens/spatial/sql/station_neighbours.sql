-- Pairs of stations within 500 m.
-- uses: station_distances
SELECT station_id AS station_a, other_id AS station_b, distance_m
FROM station_distances
WHERE distance_m <= 500 AND station_id < other_id
