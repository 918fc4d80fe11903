-- Staged rows that the replayed loads never copied, per station and day.
-- uses: load_station_status_incremental
SELECT station_id, fetched_at::DATE AS fetch_date, count(*) AS staged_rows,
       count(*) FILTER (loaded) AS warehouse_rows, count(*) FILTER (NOT loaded) AS missing_rows,
       min(fetched_at) FILTER (NOT loaded) AS first_missing_at, max(fetched_at) FILTER (NOT loaded) AS last_missing_at
FROM (SELECT *, record_id IN (SELECT record_id FROM load_station_status_incremental) AS loaded FROM raw_station_status)
GROUP BY ALL
HAVING missing_rows > 0
