-- Mean vehicle counts per station and hour, summed by region and type.
-- uses: dim_station
WITH items AS (
    SELECT station_id, date_trunc('hour', fetched_at) AS hour_ts,
           unnest(CASE WHEN json_valid(vehicle_types_available) THEN json_extract(vehicle_types_available, '$[*]') END) AS item
    FROM raw_station_status
),
means AS (
    SELECT station_id, hour_ts, item ->> 'vehicle_type_id' AS vehicle_type_id, avg((item ->> 'count')::BIGINT) AS mean
    FROM items
    WHERE json_type(item, '$.vehicle_type_id') = 'VARCHAR' AND json_type(item, '$.count') IN ('BIGINT', 'UBIGINT')
    GROUP BY ALL
)
SELECT coalesce(region_id, '') AS region_id, hour_ts, vehicle_type_id,
       count(*) AS stations, sum(mean) AS vehicles, count(*) FILTER (mean = 0) AS stations_without
FROM means
LEFT JOIN dim_station USING (station_id)
GROUP BY ALL
