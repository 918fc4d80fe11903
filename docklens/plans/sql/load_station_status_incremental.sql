-- The rows that were past the mark when they were first seen.
-- uses: status_by_run
SELECT * EXCLUDE (run_no, mark) REPLACE (
    coalesce(nullif(station_id, 'None'), '') AS station_id,
    coalesce(nullif(vehicle_types_available, 'None'), '') AS vehicle_types_available
)
FROM status_by_run
WHERE mark IS NULL OR fetched_at > mark
