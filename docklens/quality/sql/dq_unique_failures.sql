-- Natural keys that occur more than once.
SELECT check_name, key_text, key_time, count(*) AS occurrences
FROM (
    SELECT 'info_station' AS check_name, station_id AS key_text, '' AS key_time FROM raw_station_info
    UNION ALL
    SELECT 'info_name', name, '' FROM raw_station_info
    UNION ALL
    SELECT 'status_station_poll', station_id, strftime(fetched_at, '%Y-%m-%d %H:%M:%S.%f') FROM raw_station_status
    UNION ALL
    SELECT 'history_station_snapshot', station_id, strftime(snapshot_at, '%Y-%m-%d %H:%M:%S.%f') FROM station_info_history
)
WHERE key_text IS NOT NULL AND key_time IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
