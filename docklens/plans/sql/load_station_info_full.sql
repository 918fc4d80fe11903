-- Every listing, with missing text as ''.
SELECT * REPLACE (
    coalesce(nullif(station_id, 'None'), '') AS station_id,
    coalesce(nullif(name, 'None'), '') AS name,
    coalesce(nullif(short_name, 'None'), '') AS short_name,
    coalesce(nullif(region_id, 'None'), '') AS region_id,
    coalesce(nullif(rental_methods, 'None'), '') AS rental_methods,
    coalesce(nullif(station_type, 'None'), '') AS station_type,
    coalesce(nullif(external_id, 'None'), '') AS external_id
)
FROM raw_station_info
