-- The stations with possible coordinates.
-- uses: dim_station
SELECT * FROM dim_station WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)
