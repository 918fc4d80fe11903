-- Station-hours whose class changes when the rate counts bikes.
-- uses: rpt_station_metrics
SELECT station_id, hour_ts, capacity, occupancy_rate, round(available_bikes / capacity * 100, 2) AS bike_rate,
       station_status,
       if(bike_rate <= 10, 'Critical Empty', if(bike_rate >= 90, 'Critical Full', 'Normal')) AS bike_status
FROM rpt_station_metrics
WHERE capacity > 0 AND available_bikes + available_docks IS NOT NULL AND bike_status <> station_status
