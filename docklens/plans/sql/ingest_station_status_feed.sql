-- Every identified record of every usable status document.
-- uses: feed_values
SELECT system_id, poll_id, list_index, station_id,
       integers['num_bikes_available'] AS num_bikes_available, integers['num_docks_available'] AS num_docks_available,
       integers['num_bikes_disabled'] AS num_bikes_disabled, integers['is_installed'] AS is_installed,
       integers['is_renting'] AS is_renting, integers['is_returning'] AS is_returning,
       integers['last_reported'] AS last_reported, lists['vehicle_types_available'] AS vehicle_types_available,
       fetched_at
FROM feed_values
WHERE feed = 'status'
