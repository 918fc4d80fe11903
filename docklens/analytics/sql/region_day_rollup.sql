-- Service levels by region and day, with subtotals.
-- uses: regional_report
SELECT ['region_day', 'region', 'day', 'total'][grouping(region, day) + 1] AS rollup_level,
       coalesce(region, 'All') AS region_id, coalesce(day, 'All') AS report_date,
       count(DISTINCT station_id) AS stations, count(*) AS station_hours,
       count(*) FILTER (station_status = 'Critical Empty') AS empty_hours,
       count(*) FILTER (station_status = 'Critical Full') AS full_hours, avg(occupancy_rate) AS mean_occupancy_rate
FROM (SELECT * RENAME (region_id AS region), hour_ts::DATE::VARCHAR AS day FROM regional_report)
GROUP BY CUBE (region, day)
HAVING station_hours > 0
