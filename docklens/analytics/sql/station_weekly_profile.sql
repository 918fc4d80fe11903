-- Occupancy and risks per station, weekday and hour.
-- uses: rated_hours
SELECT station_id, isodow(hour_ts)::INTEGER AS day_of_week, hour(hour_ts)::INTEGER AS hour_of_day,
       count(*) AS rated_hours, avg(rate) AS mean_occupancy_rate, median(rate) AS median_occupancy_rate,
       avg((station_status = 'Critical Empty')::INTEGER) AS empty_share,
       avg((station_status = 'Critical Full')::INTEGER) AS full_share
FROM (SELECT *, least(greatest(occupancy_rate, 0), 100) AS rate FROM rated_hours)
GROUP BY ALL
