-- Stations per health class in the latest hour.
-- uses: latest_report_hour
SELECT hour_ts, station_status, count(*) AS stations FROM latest_report_hour GROUP BY ALL
