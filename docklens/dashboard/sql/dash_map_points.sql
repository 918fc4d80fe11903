-- The located stations of the latest hour.
-- uses: latest_report_hour, located_stations
SELECT station_id, station_name, lat, lon, capacity, station_status, point_color
FROM latest_report_hour
SEMI JOIN located_stations USING (station_id)
