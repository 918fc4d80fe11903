-- Station-hours more than three spreads from the usual count at that time of day.
-- uses: fct_station_status_hourly
SELECT *, (avg_bikes_available - usual_bikes) / spread AS z_score
FROM (
    SELECT station_id, hour_ts, avg_bikes_available, avg(avg_bikes_available) OVER slot AS usual_bikes,
           greatest(stddev_samp(avg_bikes_available) OVER slot, 1) AS spread
    FROM fct_station_status_hourly
    WHERE avg_bikes_available IS NOT NULL
    WINDOW slot AS (PARTITION BY station_id, hour(hour_ts))
    QUALIFY count(*) OVER slot >= 10
)
WHERE abs(z_score) > 3
