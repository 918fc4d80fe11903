-- Every day's rider changes replayed step by step from every start level, and the level with the fewest failures.
-- uses: readings, dim_station
WITH steps AS (
    SELECT station_id, fetched_at, num_bikes_available - lag(num_bikes_available) OVER timeline AS change
    FROM readings
    WHERE num_bikes_available >= 0
    WINDOW timeline AS (PARTITION BY station_id ORDER BY fetched_at)
    QUALIFY fetched_at <= lag(fetched_at) OVER timeline + INTERVAL 2 HOURS AND lag(is_installed) OVER timeline = 1
), days AS (
    SELECT station_id, capacity, if(isodow(fetched_at::DATE) > 5, 'weekend', 'weekday') AS day_type,
           list([change] ORDER BY fetched_at) AS changes
    FROM steps JOIN dim_station USING (station_id)
    WHERE 5 * abs(change) < 2 * capacity
    GROUP BY station_id, capacity, fetched_at::DATE
), replays AS (
    -- The state is the list of bikes, failed rentals, failed returns and capacity.
    SELECT *, list_reduce([[level, 0, 0, capacity]] || changes, lambda state, step: [
               least(greatest(state[1] + step[1], 0), state[4]),
               state[2] + greatest(-state[1] - step[1], 0),
               state[3] + greatest(state[1] + step[1] - state[4], 0),
               state[4]
           ]) AS final
    FROM (SELECT *, unnest(range(capacity + 1)) AS level FROM days)
), levels AS (
    SELECT station_id, day_type, capacity, count(*) AS observed_days, level AS target_bikes,
           sum(final[2])::BIGINT AS failed_rentals, sum(final[3])::BIGINT AS failed_returns
    FROM replays
    GROUP BY ALL
)
SELECT *, max(failed_rentals + failed_returns) FILTER (target_bikes = capacity // 2) OVER station AS half_full_failures
FROM levels
WINDOW station AS (PARTITION BY station_id, day_type)
QUALIFY row_number() OVER (station ORDER BY failed_rentals + failed_returns, abs(2 * target_bikes - capacity), target_bikes) = 1
