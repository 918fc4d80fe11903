-- The least-squares line of each station's rate over time.
-- uses: rated_hours
SELECT station_id, count(*) AS rated_hours, avg(occupancy_rate) AS mean_occupancy_rate,
       if(count(DISTINCT occupancy_rate) > 1, regr_slope(occupancy_rate, day), 0) AS slope_per_day,
       CASE WHEN count(DISTINCT occupancy_rate) > 1 THEN pow(corr(occupancy_rate, day), 2) END AS r_squared
FROM (SELECT *, epoch(hour_ts) / 86400 AS day FROM rated_hours)
GROUP BY station_id
HAVING count(*) >= 24
