-- Runs of consecutive hours in one critical class.
-- uses: rated_hours
WITH episodes AS (
    SELECT station_id, min(hour_ts) AS first_hour, max(hour_ts) AS last_hour, station_status, count(*) AS duration_hours
    FROM (
        SELECT *, hour_ts - to_hours(row_number() OVER (PARTITION BY station_id, station_status ORDER BY hour_ts)) AS island
        FROM rated_hours
        WHERE station_status <> 'Normal'
    )
    GROUP BY station_id, station_status, island
)
SELECT e.*, coalesce(n.station_status = 'Normal', false) AS recovered
FROM episodes AS e
LEFT JOIN rated_hours AS n ON n.station_id = e.station_id AND n.hour_ts = last_hour + INTERVAL 1 HOUR
