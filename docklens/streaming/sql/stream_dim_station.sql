-- Each station of the systems' newest listings once, with missing text as ''.
-- uses: ingest_station_info_feed
SELECT * EXCLUDE (system_id, poll_id, list_index) REPLACE (
           coalesce(nullif(name, 'None'), '') AS name,
           coalesce(nullif(short_name, 'None'), '') AS short_name,
           coalesce(nullif(region_id, 'None'), '') AS region_id,
           coalesce(nullif(rental_methods, 'None'), '') AS rental_methods,
           coalesce(nullif(station_type, 'None'), '') AS station_type,
           coalesce(nullif(external_id, 'None'), '') AS external_id
       ),
       system_id, poll_id
FROM ingest_station_info_feed
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY poll_id DESC, list_index DESC) = 1
