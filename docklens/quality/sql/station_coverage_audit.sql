-- Every station of either table with what each knows about it.
WITH mentions AS (
    SELECT station_id, fetched_at FROM raw_station_status
    UNION ALL
    SELECT station_id, NULL FROM raw_station_info
)
SELECT station_id,
       CASE count(fetched_at) WHEN 0 THEN 'silent' WHEN count(*) THEN 'orphan' ELSE 'matched' END AS coverage,
       count(*) - count(fetched_at) AS listings, count(fetched_at) AS status_rows,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       count(DISTINCT date_trunc('hour', fetched_at)) AS hours_reported,
       hours_reported / (SELECT greatest(count(DISTINCT date_trunc('hour', fetched_at)), 1) FROM mentions) AS hour_share
FROM mentions
GROUP BY station_id
