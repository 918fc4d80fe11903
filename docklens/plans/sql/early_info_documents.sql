-- The information documents that the first of two replayed runs sees.
SELECT * FROM station_info_feed WHERE landed_at <= TIMESTAMP '2025-06-24 08:30:00'
