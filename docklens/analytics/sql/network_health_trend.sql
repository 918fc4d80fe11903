-- The hourly share of critical stations against the last day and the last week.
-- uses: rpt_station_metrics
SELECT *,
       avg(critical_share) OVER (ORDER BY hour_ts RANGE INTERVAL 23 HOURS PRECEDING) AS critical_share_24h,
       max(critical_share) OVER (
           ORDER BY hour_ts RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 168 HOURS PRECEDING
       ) AS critical_share_week_ago
FROM (
    SELECT hour_ts, count(*) AS stations, count(*) FILTER (station_status = 'Critical Empty') AS empty_stations,
           count(*) FILTER (station_status = 'Critical Full') AS full_stations,
           (empty_stations + full_stations) / stations AS critical_share
    FROM rpt_station_metrics
    GROUP BY hour_ts
)
