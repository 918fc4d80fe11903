-- Bikes to move at each critical station-hour, ranked within region, hour and status.
-- uses: rated_hours
SELECT *, (row_number() OVER (
           PARTITION BY region_id, hour_ts, station_status ORDER BY abs(bikes_to_move) DESC, station_id
       ))::INTEGER AS priority_no
FROM (
    SELECT station_id, hour_ts, region_id, station_status,
           trunc(least(greatest(available_docks, 0), capacity) - capacity / 2)::BIGINT AS bikes_to_move
    FROM rated_hours
    WHERE station_status <> 'Normal'
)
