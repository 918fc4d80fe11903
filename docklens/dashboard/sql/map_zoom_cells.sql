-- Located report rows per hour and map cell, at three zoom levels.
-- uses: rpt_station_metrics, located_stations
SELECT hour_ts, zoom, floor(lon * pow(2, zoom))::BIGINT AS cell_x, floor(lat * pow(2, zoom))::BIGINT AS cell_y,
       count(*) AS stations, count(*) FILTER (station_status = 'Critical Empty') AS empty_stations,
       count(*) FILTER (station_status = 'Critical Full') AS full_stations,
       coalesce(sum(available_bikes), 0) AS total_bikes
FROM (SELECT *, unnest([0, 3, 6]) AS zoom FROM rpt_station_metrics SEMI JOIN located_stations USING (station_id))
GROUP BY ALL
