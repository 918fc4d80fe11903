-- The staged listing as the models read it, numbered in load order.
-- uses: ingest_station_info_feed
SELECT row_number() OVER (ORDER BY poll_id, list_index) AS record_id,
       * EXCLUDE (system_id, poll_id, list_index) REPLACE (coalesce(nullif(station_id, 'None'), '') AS station_id),
       NULL::BOOLEAN AS has_kiosk
FROM ingest_station_info_feed
