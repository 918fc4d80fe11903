-- The report over the rows that the replayed whole-hour builds left in effect.
-- uses: whole_hour_fact_input AS raw_station_status, rpt_station_metrics
SELECT * FROM rpt_station_metrics
