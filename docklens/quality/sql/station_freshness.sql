-- Readings by the age of their report, per station and day.
-- uses: readings
SELECT station_id, fetched_at::DATE AS fetch_date, count(*) AS readings,
       count(*) FILTER (age BETWEEN 0 AND 3600) AS fresh_readings, count(*) FILTER (age > 3600) AS stale_readings,
       count(*) FILTER (age < 0) AS future_readings, count(*) FILTER (age IS NULL) AS unknown_readings,
       max(age) FILTER (age >= 0) AS max_age_seconds
FROM (SELECT *, epoch_us(fetched_at) // 1000000 - last_reported AS age FROM readings)
GROUP BY ALL
