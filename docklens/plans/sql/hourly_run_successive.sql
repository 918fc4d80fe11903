-- The first run's report, followed by the later hours of a run over everything.
-- uses: early_hourly_run, hourly_run
SELECT * FROM early_hourly_run
UNION ALL
SELECT * FROM hourly_run WHERE hour_ts > (SELECT coalesce(max(hour_ts), TIMESTAMP '-infinity') FROM early_hourly_run)
