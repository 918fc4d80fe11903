-- Counts weighted by how long each reading stood within each hour.
-- uses: readings
WITH spans AS (
    SELECT station_id, num_bikes_available AS bikes, num_docks_available AS docks, fetched_at AS since,
           least(lead(fetched_at) OVER (PARTITION BY station_id ORDER BY fetched_at), fetched_at + INTERVAL 2 HOURS) AS until
    FROM readings
    WHERE num_bikes_available >= 0 AND num_docks_available >= 0
),
pieces AS (
    SELECT *, epoch_us(least(until, hour_ts + INTERVAL 1 HOUR)) - epoch_us(greatest(since, hour_ts)) AS micros
    FROM (SELECT *, unnest(range(date_trunc('hour', since), until, INTERVAL 1 HOUR)) AS hour_ts FROM spans)
)
SELECT station_id, hour_ts, sum(micros) / 1e6 AS covered_seconds,
       sum(micros * bikes) / sum(micros) AS weighted_bikes, sum(micros * docks) / sum(micros) AS weighted_docks,
       sum(if(bikes = 0, micros, 0)) / 1e6 AS empty_seconds, sum(if(docks = 0, micros, 0)) / 1e6 AS full_seconds
FROM pieces
GROUP BY ALL
