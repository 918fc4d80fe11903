-- Each station-hour with its listing, occupancy, health class and colour.
-- uses: dim_station, fct_station_status_hourly
SELECT station_id, hour_ts, station_id_hour_ts, name AS station_name, short_name, lat, lon, capacity,
       avg_bikes_available AS available_bikes, avg_docks_available AS available_docks,
       capacity - avg_docks_available AS occupancy,
       if(capacity > 0, round(occupancy / capacity * 100, 2), 0) AS occupancy_rate,
       last_reported_ts,
       if(occupancy_rate <= 10, 'Critical Empty', if(occupancy_rate >= 90, 'Critical Full', 'Normal')) AS station_status,
       MAP {'Critical Empty': '#FF0000', 'Normal': '#32CD32', 'Critical Full': '#1E90FF'}[station_status] AS point_color
FROM fct_station_status_hourly
LEFT JOIN dim_station USING (station_id)
