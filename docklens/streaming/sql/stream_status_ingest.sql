-- Every staged status record, with missing text as ''.
-- uses: ingest_station_status_feed
SELECT * REPLACE (
    coalesce(nullif(station_id, 'None'), '') AS station_id,
    coalesce(nullif(vehicle_types_available, 'None'), '') AS vehicle_types_available
)
FROM ingest_station_status_feed
