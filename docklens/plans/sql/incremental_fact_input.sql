-- For each station-hour, the rows of the last build that aggregated any of them.
-- uses: status_seen_by_builds
SELECT *
FROM status_seen_by_builds
WHERE stored_hour IS NULL OR fetched_at > stored_hour
QUALIFY build_no = max(build_no) OVER (PARTITION BY station_id, date_trunc('hour', fetched_at))
