-- Each status row once per replayed build that sees it, with the newest hour stored before that build.
-- uses: status_by_run
SELECT s.*, build_no,
       (SELECT date_trunc('hour', max(fetched_at)) FROM status_by_run WHERE run_no < build_no) AS stored_hour
FROM range(1, 4) AS builds(build_no)
JOIN status_by_run AS s ON s.run_no <= build_no
