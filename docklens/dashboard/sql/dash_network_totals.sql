-- Bikes and stations in the latest hour.
-- uses: latest_report_hour
SELECT hour_ts, coalesce(sum(available_bikes), 0) AS active_bikes, count(DISTINCT station_id) AS reporting_stations
FROM latest_report_hour
GROUP BY hour_ts
