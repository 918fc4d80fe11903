-- Rows per hour in each layer after one uninterrupted run.
-- uses: stream_status_ingest
SELECT hour_ts, sum(records)::BIGINT AS staged_rows, staged_rows AS warehouse_rows,
       count(*) AS fact_rows, count(*) AS report_rows, coalesce(sum(bikes), 0) AS bikes_total
FROM (
    SELECT station_id, date_trunc('hour', fetched_at) AS hour_ts, count(*) AS records, avg(num_bikes_available) AS bikes
    FROM stream_status_ingest
    GROUP BY ALL
)
GROUP BY hour_ts
