-- The report rows of the latest hour.
-- uses: rpt_station_metrics
SELECT * FROM rpt_station_metrics QUALIFY hour_ts = max(hour_ts) OVER ()
