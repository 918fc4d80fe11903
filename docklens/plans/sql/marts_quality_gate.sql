-- The eleven assertions on a build with one listing per station, and on one with all listings.
-- uses: dim_station, rpt_station_metrics
WITH listings AS (
    SELECT 'deduplicated' AS build, station_id FROM dim_station
    UNION ALL
    SELECT 'unmerged', station_id FROM raw_station_info
),
hours AS (
    SELECT unnest(['deduplicated', 'unmerged']) AS build,
           station_id, hour_ts::VARCHAR AS hour_ts, station_id_hour_ts, station_status
    FROM rpt_station_metrics
),
models AS (
    SELECT 'dim_station' AS model, * FROM listings
    UNION ALL BY NAME
    SELECT 'fct_station_status_hourly' AS model, * FROM hours
    UNION ALL BY NAME
    SELECT 'rpt_station_metrics' AS model, * FROM hours LEFT JOIN listings USING (build, station_id)
),
frequencies AS (
    SELECT build, model, column_name, value, count(*) AS n
    FROM models UNPIVOT INCLUDE NULLS (value FOR column_name IN (station_id, hour_ts, station_id_hour_ts, station_status))
    GROUP BY ALL
),
assertions(model, column_name, assertion) AS (
    VALUES ('dim_station', 'station_id', 'not_null'), ('dim_station', 'station_id', 'unique'),
           ('rpt_station_metrics', 'station_status', 'accepted_values')
    UNION ALL
    SELECT unnest(['fct_station_status_hourly', 'rpt_station_metrics']), *
    FROM (VALUES ('station_id_hour_ts', 'unique'), ('station_id_hour_ts', 'not_null'),
                 ('station_id', 'not_null'), ('hour_ts', 'not_null'))
),
counted AS (
    SELECT build, model, column_name, assertion, coalesce(sum(n), 0)::BIGINT AS rows_checked,
           coalesce(sum(CASE WHEN assertion = 'not_null' AND value IS NULL THEN n
                             WHEN assertion = 'unique' AND value IS NOT NULL AND n > 1 THEN 1
                             WHEN assertion = 'accepted_values'
                                  AND value NOT IN ('Critical Empty', 'Normal', 'Critical Full') THEN n
                        END), 0)::BIGINT AS failures
    FROM (SELECT unnest(['deduplicated', 'unmerged']) AS build, * FROM assertions)
    LEFT JOIN frequencies USING (build, model, column_name)
    GROUP BY ALL
)
SELECT *, sum(failures) OVER (PARTITION BY build) = 0 AS gate_passed FROM counted
