-- The hourly fact over the rows that the replayed incremental builds left in effect.
-- uses: incremental_fact_input AS raw_station_status, fct_station_status_hourly
SELECT * FROM fct_station_status_hourly
