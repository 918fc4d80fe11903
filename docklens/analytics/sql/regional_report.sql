-- The report with each station's region.
-- uses: rpt_station_metrics, dim_station
SELECT r.*, coalesce(region_id, '') AS region_id FROM rpt_station_metrics AS r LEFT JOIN dim_station USING (station_id)
