-- Runs of consecutive snapshots with equal values.
-- uses: snapshot_listings
WITH islands AS (
    SELECT *, snapshot_no - row_number() OVER (
               PARTITION BY station_id, name, region_id, lat, lon, capacity ORDER BY snapshot_no) AS island
    FROM snapshot_listings
)
SELECT station_id, (row_number() OVER (PARTITION BY station_id ORDER BY min(snapshot_at)))::INTEGER AS version_no,
       min(snapshot_at) AS valid_from, last(next_snapshot_at ORDER BY snapshot_at) AS valid_to,
       valid_to IS NULL AS is_current, name, region_id, lat, lon, capacity
FROM islands
GROUP BY station_id, name, region_id, lat, lon, capacity, island
