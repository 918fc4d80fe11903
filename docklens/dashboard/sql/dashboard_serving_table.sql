-- Headline numbers per hour, for each status and for all of them.
-- uses: rpt_station_metrics
SELECT hour_ts, coalesce(station_status, 'All') AS status_filter, count(*) AS stations,
       coalesce(sum(available_bikes), 0) AS total_bikes, coalesce(sum(available_docks), 0) AS total_docks,
       coalesce(sum(capacity), 0)::BIGINT AS total_capacity,
       count(*) / max(count(*)) OVER (PARTITION BY hour_ts) AS station_share
FROM rpt_station_metrics
GROUP BY hour_ts, ROLLUP (station_status)
