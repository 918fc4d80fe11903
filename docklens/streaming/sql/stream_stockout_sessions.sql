-- Zero-bike rows grouped into sessions with gaps of at most 90 minutes.
WITH moments AS (
    SELECT station_id, fetched_at, count(*) AS n,
           fetched_at > lag(fetched_at) OVER (PARTITION BY station_id ORDER BY fetched_at) + INTERVAL 90 MINUTES AS after_gap
    FROM raw_station_status
    WHERE num_bikes_available = 0
    GROUP BY station_id, fetched_at
)
SELECT station_id, min(fetched_at) AS first_empty_at, max(fetched_at) AS last_empty_at, sum(n)::BIGINT AS observations
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY station_id ORDER BY fetched_at) AS session FROM moments)
GROUP BY station_id, session
