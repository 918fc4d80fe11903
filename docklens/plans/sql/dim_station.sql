-- The last inserted listing of each station, with missing text as ''.
SELECT * EXCLUDE (record_id, has_kiosk) REPLACE (
    coalesce(nullif(name, 'None'), '') AS name,
    coalesce(nullif(short_name, 'None'), '') AS short_name,
    coalesce(nullif(region_id, 'None'), '') AS region_id,
    coalesce(nullif(rental_methods, 'None'), '') AS rental_methods,
    coalesce(nullif(station_type, 'None'), '') AS station_type,
    coalesce(nullif(external_id, 'None'), '') AS external_id
)
FROM raw_station_info
QUALIFY record_id = max(record_id) OVER (PARTITION BY station_id)
