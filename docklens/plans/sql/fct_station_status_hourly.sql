-- Mean counts per station and hour, over all status rows.
SELECT station_id, date_trunc('hour', fetched_at) AS hour_ts,
       avg(num_bikes_available) AS avg_bikes_available, avg(num_docks_available) AS avg_docks_available,
       max(last_reported) AS last_reported_ts, md5(station_id || '|' || hour_ts::VARCHAR) AS station_id_hour_ts
FROM raw_station_status
GROUP BY station_id, hour_ts
