-- Each hour as the first build that reached it saw it, with that build's snapshot of the listing.
-- uses: status_seen_by_builds, snapshot_listings
WITH hours AS (
    SELECT build_no, station_id, date_trunc('hour', fetched_at) AS hour_ts, avg(num_bikes_available) AS available_bikes,
           avg(num_docks_available) AS available_docks, max(last_reported) AS last_reported_ts
    FROM status_seen_by_builds
    WHERE stored_hour IS NULL OR date_trunc('hour', fetched_at) > stored_hour
    GROUP BY ALL
),
listings AS (
    SELECT build_no, station_id, coalesce(nullif(name, 'None'), '') AS station_name,
           coalesce(nullif(short_name, 'None'), '') AS short_name, lat, lon, capacity
    FROM (VALUES (1, TIMESTAMP '2025-06-16 08:30:00'), (2, TIMESTAMP '2025-06-20 17:30:00'), (3, TIMESTAMP 'infinity'))
         AS builds(build_no, moment)
    JOIN snapshot_listings ON snapshot_at <= moment
    QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY build_no)
)
SELECT station_id, hour_ts, md5(station_id || '|' || hour_ts::VARCHAR) AS station_id_hour_ts,
       station_name, short_name, lat, lon, capacity, available_bikes, available_docks,
       capacity - available_docks AS occupancy,
       if(capacity > 0, round(occupancy / capacity * 100, 2), 0) AS occupancy_rate,
       last_reported_ts,
       if(occupancy_rate <= 10, 'Critical Empty', if(occupancy_rate >= 90, 'Critical Full', 'Normal')) AS station_status,
       MAP {'Critical Empty': '#FF0000', 'Normal': '#32CD32', 'Critical Full': '#1E90FF'}[station_status] AS point_color
FROM hours
LEFT JOIN listings USING (build_no, station_id)
