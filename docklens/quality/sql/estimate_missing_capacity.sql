-- The most frequent total of bikes and docks at stations without a usable capacity.
-- uses: dim_station, readings
WITH totals AS (
    SELECT station_id, if(dim_station.station_id IS NULL, 'unlisted', 'no_capacity') AS reason,
           CASE WHEN num_bikes_available >= 0 AND num_docks_available >= 0
                THEN num_bikes_available + num_docks_available + if(num_bikes_disabled > 0, num_bikes_disabled, 0)
           END AS total
    FROM readings
    LEFT JOIN dim_station USING (station_id)
    WHERE capacity IS NULL OR capacity <= 0
)
SELECT station_id, reason, total AS estimated_capacity, count(total) AS supporting_readings,
       (sum(count(total)) OVER (PARTITION BY station_id))::BIGINT AS complete_readings
FROM totals
GROUP BY station_id, reason, total
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY count(total) DESC, total DESC) = 1
