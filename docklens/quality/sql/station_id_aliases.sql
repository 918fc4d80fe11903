-- Unlisted reporting ids that equal a listed one but for case or surrounding spaces.
-- uses: dim_station
WITH orphans AS (
    SELECT station_id, count(*) AS status_rows, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
    FROM raw_station_status ANTI JOIN dim_station USING (station_id)
    GROUP BY station_id
)
SELECT orphans.station_id, min(listed.station_id) AS listed_station_id, count(*) AS listed_matches,
       status_rows, first_fetched_at, last_fetched_at
FROM orphans JOIN dim_station AS listed ON lower(trim(orphans.station_id)) = lower(trim(listed.station_id))
GROUP BY ALL
