-- Every identified record of every usable information document.
-- uses: feed_values
SELECT system_id, poll_id, list_index, station_id,
       texts['name'] AS name, texts['short_name'] AS short_name, texts['region_id'] AS region_id,
       numbers['lat'] AS lat, numbers['lon'] AS lon, integers['capacity'] AS capacity,
       lists['rental_methods'] AS rental_methods,
       texts['station_type'] AS station_type, texts['external_id'] AS external_id,
       booleans['eightd_has_key_dispenser'] AS eightd_has_key_dispenser,
       booleans['electric_bike_surcharge_waiver'] AS electric_bike_surcharge_waiver
FROM feed_values
WHERE feed = 'info'
