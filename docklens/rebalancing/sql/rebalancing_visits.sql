-- Changes of at least five bikes and 40% of the capacity between readings at most two hours apart.
-- uses: readings, dim_station
WITH steps AS (
    SELECT station_id, lag(fetched_at) OVER timeline AS earliest_at, fetched_at AS latest_at,
           lag(num_bikes_available) OVER timeline AS bikes_before, num_bikes_available AS bikes_after
    FROM readings
    WHERE num_bikes_available >= 0
    WINDOW timeline AS (PARTITION BY station_id ORDER BY fetched_at)
), classed AS (
    SELECT *, abs(bikes_after - bikes_before) AS bikes,
           [CASE WHEN rate <= 10 THEN 'Critical Empty' WHEN rate >= 90 THEN 'Critical Full' ELSE 'Normal' END
            FOR rate IN [round(n / capacity * 100, 2) FOR n IN [bikes_before, bikes_after]]] AS classes
    FROM steps JOIN dim_station USING (station_id)
)
SELECT station_id, region_id, earliest_at, latest_at, if(bikes_after > bikes_before, 'drop_off', 'pick_up') AS action,
       bikes, classes[1] AS status_before, classes[2] AS status_after
FROM classed
WHERE latest_at <= earliest_at + INTERVAL 2 HOURS
  AND bikes >= greatest(5, 0.4::DOUBLE * capacity)
  AND greatest(bikes_before, bikes_after) <= capacity
