-- Each station's last inserted row of each snapshot, with the snapshot's number and successor.
WITH snapshots AS (
    SELECT snapshot_at, row_number() OVER calendar AS snapshot_no, lead(snapshot_at) OVER calendar AS next_snapshot_at
    FROM (SELECT DISTINCT snapshot_at FROM station_info_history)
    WINDOW calendar AS (ORDER BY snapshot_at)
)
SELECT station_id, snapshot_at, snapshot_no, next_snapshot_at, name, short_name, region_id, lat, lon, capacity
FROM station_info_history
JOIN snapshots USING (snapshot_at)
QUALIFY row_number() OVER (PARTITION BY station_id, snapshot_at ORDER BY record_id DESC) = 1
