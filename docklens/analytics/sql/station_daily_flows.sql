-- Rises and falls of the bike count between readings at most two hours apart.
-- uses: readings
SELECT station_id, fetched_at::DATE AS flow_date, count(*) AS step_count,
       sum(greatest(change, 0))::BIGINT AS bikes_in, sum(greatest(-change, 0))::BIGINT AS bikes_out,
       sum(change)::BIGINT AS net_flow, max(abs(change)) AS largest_jump
FROM (
    SELECT station_id, fetched_at, num_bikes_available - lag(num_bikes_available) OVER timeline AS change
    FROM readings
    WHERE num_bikes_available >= 0
    WINDOW timeline AS (PARTITION BY station_id ORDER BY fetched_at)
    QUALIFY fetched_at <= lag(fetched_at) OVER timeline + INTERVAL 2 HOURS
)
GROUP BY ALL
