-- However the rows are batched, the stream ends with the full report.
-- uses: rpt_station_metrics
SELECT * FROM rpt_station_metrics
