-- The report after the first of two replayed runs.
-- uses: early_info_documents AS station_info_feed, early_status_documents AS station_status_feed, hourly_run
SELECT * FROM hourly_run
