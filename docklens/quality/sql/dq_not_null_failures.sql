-- Nulls in required columns.
WITH cells AS (
    SELECT 'raw_station_info' AS table_name, record_id, station_id,
           unnest(['station_id', 'name', 'lat', 'lon', 'capacity']) AS column_name,
           unnest([station_id IS NULL, name IS NULL, lat IS NULL, lon IS NULL, capacity IS NULL]) AS fails
    FROM raw_station_info
    UNION ALL
    SELECT 'raw_station_status', record_id, station_id,
           unnest(['station_id', 'num_bikes_available', 'num_docks_available',
                   'is_installed', 'is_renting', 'is_returning']),
           unnest([station_id IS NULL, num_bikes_available IS NULL, num_docks_available IS NULL,
                   is_installed IS NULL, is_renting IS NULL, is_returning IS NULL])
    FROM raw_station_status
)
SELECT table_name, column_name, record_id, station_id FROM cells WHERE fails
