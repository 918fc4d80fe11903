-- Moves between health classes from one hour to the next.
-- uses: rated_hours
SELECT *, transitions / sum(transitions) OVER (PARTITION BY hour_of_day, from_status) AS probability
FROM (
    SELECT hour(a.hour_ts)::INTEGER AS hour_of_day, a.station_status AS from_status, b.station_status AS to_status,
           count(*) AS transitions
    FROM rated_hours AS a
    JOIN rated_hours AS b ON a.station_id = b.station_id AND b.hour_ts = a.hour_ts + INTERVAL 1 HOUR
    GROUP BY ALL
)
