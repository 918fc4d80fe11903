-- Every hour of each station's life with its latest known bike count.
-- uses: fct_station_status_hourly
WITH calendar AS (
    SELECT station_id, unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
    FROM fct_station_status_hourly
    GROUP BY station_id
)
SELECT c.station_id, c.hour_ts, coalesce(known.hour_ts = c.hour_ts, false) AS observed,
       avg_bikes_available AS filled_bikes, date_diff('hour', known.hour_ts, c.hour_ts) AS age_hours
FROM calendar AS c
ASOF LEFT JOIN (SELECT * FROM fct_station_status_hourly WHERE avg_bikes_available IS NOT NULL) AS known
    ON c.station_id = known.station_id AND c.hour_ts >= known.hour_ts
