-- Gaps of more than three hours after a station's poll times.
SELECT station_id, last_seen_at, resumed_at, (epoch_us(until) - epoch_us(last_seen_at)) // 1000000 AS silent_seconds
FROM (
    SELECT station_id, fetched_at AS last_seen_at, lead(fetched_at) OVER timeline AS resumed_at,
           coalesce(lead(fetched_at) OVER timeline, max(fetched_at) OVER ()) AS until
    FROM (SELECT DISTINCT station_id, fetched_at FROM raw_station_status)
    WINDOW timeline AS (PARTITION BY station_id ORDER BY fetched_at)
)
WHERE until > last_seen_at + INTERVAL 3 HOURS
