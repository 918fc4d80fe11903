-- All panels for three requests: the latest hour, its full stations, and a past morning with a zoomed map.
-- uses: rpt_station_metrics
WITH requests(request_no, chosen_hour, chosen_status, zoomed) AS (
    VALUES (1, (SELECT max(hour_ts) FROM rpt_station_metrics), NULL, false),
           (2, (SELECT max(hour_ts) FROM rpt_station_metrics), 'Critical Full', false),
           (3, TIMESTAMP '2025-06-16 08:00:00', NULL, true)
), in_hour AS (
    SELECT * FROM requests JOIN rpt_station_metrics ON hour_ts = chosen_hour
), selected AS (
    SELECT * FROM in_hour WHERE station_status = coalesce(chosen_status, station_status)
), summed AS (
    SELECT unnest([1, 2, 3]) AS request_no, 'hours' AS panel, strftime(hour_ts, '%Y-%m-%d %H:00:00') AS item,
           count(*) AS stations, sum(available_bikes) AS bikes
    FROM rpt_station_metrics GROUP BY hour_ts
    UNION ALL
    SELECT request_no, 'status', station_status, count(*), sum(available_bikes) FROM in_hour GROUP BY ALL
    UNION ALL
    SELECT request_no, 'totals', 'All', count(station_id), coalesce(sum(available_bikes), 0)
    FROM requests LEFT JOIN selected USING (request_no) GROUP BY ALL
), listed AS (
    SELECT 'table' AS panel, *,
           row_number() OVER (PARTITION BY request_no ORDER BY occupancy_rate NULLS LAST, station_id) AS row_no
    FROM selected
    UNION ALL
    SELECT 'map', *, row_number() OVER (PARTITION BY request_no ORDER BY capacity DESC NULLS LAST, station_id) AS row_no
    FROM selected
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat != 0 OR lon != 0)
      AND (NOT zoomed OR lat BETWEEN 45.99 AND 46.05 AND lon BETWEEN -30.01 AND -29.40)
    QUALIFY NOT zoomed OR row_no <= 50
)
SELECT * FROM summed
UNION ALL BY NAME
SELECT request_no, panel, station_id AS item, 1::BIGINT AS stations, available_bikes AS bikes, row_no, station_name,
       capacity, occupancy, occupancy_rate, lat, lon, point_color
FROM listed
