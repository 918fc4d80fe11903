-- Runs of readings in the same state other than in service.
-- uses: readings
WITH states AS (
    SELECT station_id, fetched_at,
           CASE WHEN is_installed = 0 THEN 'not_installed' WHEN is_renting = 0 AND is_returning = 0 THEN 'closed'
                WHEN is_renting = 0 THEN 'no_rentals' WHEN is_returning = 0 THEN 'no_returns' END AS outage_type
    FROM readings
),
islands AS (
    SELECT *, lead(fetched_at) OVER timeline AS next_at,
           row_number() OVER timeline - row_number() OVER (PARTITION BY station_id, outage_type ORDER BY fetched_at) AS island
    FROM states
    WINDOW timeline AS (PARTITION BY station_id ORDER BY fetched_at)
)
SELECT station_id, min(fetched_at) AS started_at, last(next_at ORDER BY fetched_at) AS ended_at, outage_type,
       count(*) AS readings
FROM islands
WHERE outage_type IS NOT NULL
GROUP BY station_id, outage_type, island
