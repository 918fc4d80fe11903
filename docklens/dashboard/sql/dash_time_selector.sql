-- Every hour that has status rows.
SELECT hour_ts, hour_ts::DATE AS report_date, hour(hour_ts)::INTEGER AS hour_of_day,
       count(DISTINCT station_id) AS stations, hour_ts = max(hour_ts) OVER () AS is_latest
FROM (SELECT station_id, date_trunc('hour', fetched_at) AS hour_ts FROM raw_station_status)
GROUP BY hour_ts
