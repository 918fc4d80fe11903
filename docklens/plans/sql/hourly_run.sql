-- The report over the records of the landed documents.
-- uses: warehouse_listings AS raw_station_info, stream_status_ingest AS raw_station_status, rpt_station_metrics
SELECT * FROM rpt_station_metrics
