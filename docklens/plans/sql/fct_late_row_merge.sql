-- The full hourly fact, with the runs that brought each station-hour its rows.
-- uses: fct_station_status_hourly, status_by_run
SELECT *
FROM fct_station_status_hourly
JOIN (
    SELECT station_id, date_trunc('hour', fetched_at) AS hour_ts,
           count(*) AS source_rows, min(run_no) AS first_run, max(run_no) AS last_run
    FROM status_by_run
    GROUP BY ALL
) USING (station_id, hour_ts)
