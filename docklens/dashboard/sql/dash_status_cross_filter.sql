-- The critically empty stations of the latest hour, with their totals.
-- uses: latest_report_hour
SELECT station_id, station_name, lat, lon, capacity, available_bikes, occupancy, occupancy_rate, point_color,
       count(*) OVER () AS selected_stations, coalesce(sum(available_bikes) OVER (), 0) AS selected_bikes
FROM latest_report_hour
WHERE station_status = 'Critical Empty'
