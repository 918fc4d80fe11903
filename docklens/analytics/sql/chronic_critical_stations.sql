-- The five stations per region and critical class with the most such hours.
-- uses: rated_hours
SELECT region_id, station_status,
       (row_number() OVER (PARTITION BY region_id, station_status ORDER BY count(*) DESC, station_id))::INTEGER AS rank_no,
       station_id, count(*) AS critical_hours, (sum(count(*)) OVER station)::BIGINT AS rated_hours,
       count(*) / sum(count(*)) OVER station AS critical_share
FROM rated_hours
GROUP BY region_id, station_status, station_id
WINDOW station AS (PARTITION BY station_id)
QUALIFY rank_no <= 5 AND station_status <> 'Normal'
