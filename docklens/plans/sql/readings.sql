-- The last inserted status row of each station and poll.
SELECT *
FROM raw_station_status
QUALIFY row_number() OVER (PARTITION BY station_id, fetched_at ORDER BY record_id DESC) = 1
