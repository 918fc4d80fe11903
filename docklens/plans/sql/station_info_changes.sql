-- Differences between each snapshot and the one before it.
-- uses: snapshot_listings
SELECT *
FROM (
    SELECT coalesce(b.station_id, a.station_id) AS station_id, coalesce(b.snapshot_at, a.next_snapshot_at) AS snapshot_at,
           if(a.station_id IS NULL, 'added', if(b.station_id IS NULL, 'removed', 'changed')) AS change_type,
           if(change_type <> 'changed', '', concat_ws(',',
               CASE WHEN a.name IS DISTINCT FROM b.name THEN 'name' END,
               CASE WHEN a.short_name IS DISTINCT FROM b.short_name THEN 'short_name' END,
               CASE WHEN a.region_id IS DISTINCT FROM b.region_id THEN 'region_id' END,
               CASE WHEN a.lat IS DISTINCT FROM b.lat THEN 'lat' END,
               CASE WHEN a.lon IS DISTINCT FROM b.lon THEN 'lon' END,
               CASE WHEN a.capacity IS DISTINCT FROM b.capacity THEN 'capacity' END)) AS changed_columns,
           a.capacity AS old_capacity, b.capacity AS new_capacity
    FROM (SELECT * FROM snapshot_listings WHERE next_snapshot_at IS NOT NULL) AS a
    FULL JOIN (SELECT * FROM snapshot_listings WHERE snapshot_no > 1) AS b
        ON a.station_id = b.station_id AND a.next_snapshot_at = b.snapshot_at
)
WHERE change_type <> 'changed' OR changed_columns <> ''
