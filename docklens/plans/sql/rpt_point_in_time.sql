-- Each station-hour against the station's latest listing at or before it.
-- uses: fct_station_status_hourly, snapshot_listings
SELECT f.station_id, hour_ts, snapshot_at,
       CASE WHEN snapshot_at IS NOT NULL THEN coalesce(nullif(name, 'None'), '') END AS station_name,
       capacity, avg_docks_available AS available_docks,
       if(capacity > 0, round((capacity - available_docks) / capacity * 100, 2), 0) AS occupancy_rate,
       if(occupancy_rate <= 10, 'Critical Empty', if(occupancy_rate >= 90, 'Critical Full', 'Normal')) AS station_status
FROM fct_station_status_hourly AS f
ASOF LEFT JOIN snapshot_listings AS s ON f.station_id = s.station_id AND hour_ts >= snapshot_at
