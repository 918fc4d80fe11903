-- The size of each model after each build; a model exists from its first build on.
-- uses: dim_station, fct_station_status_hourly
WITH sizes(model, first_build, stored_rows, stored_stations) AS (
    SELECT 'dim_station', 1, count(*), count(*) FROM dim_station
    UNION ALL
    SELECT 'fct_station_status_hourly', 2, count(*), count(DISTINCT station_id) FROM fct_station_status_hourly
    UNION ALL
    SELECT 'rpt_station_metrics', 3, count(*), count(DISTINCT station_id) FROM fct_station_status_hourly
)
SELECT build_no, model, build_no IN (first_build, 3) AS selected,
       CASE WHEN build_no >= first_build THEN stored_rows END AS stored_rows,
       CASE WHEN build_no >= first_build THEN stored_stations END AS stored_stations
FROM (SELECT *, unnest([1, 2, 3]) AS build_no FROM sizes)
