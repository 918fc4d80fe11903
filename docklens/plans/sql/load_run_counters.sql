-- What each of the replayed loads, and one more, sees, loads and skips.
-- uses: status_by_run
SELECT run::INTEGER AS run_no,
       count(*) FILTER (s.run_no <= run) AS rows_visible,
       max(fetched_at) FILTER (s.run_no < run) AS mark_before,
       max(fetched_at) AS mark_after,
       count(*) FILTER (s.run_no = run AND (mark IS NULL OR fetched_at > mark)) AS rows_loaded,
       count(*) FILTER (s.run_no = run AND fetched_at <= mark) AS rows_skipped,
       if(rows_visible = 0, 'empty_source', if(rows_loaded = 0, 'nothing_new', 'loaded')) AS outcome
FROM range(1, 5) AS runs(run)
LEFT JOIN status_by_run AS s ON s.run_no <= run
GROUP BY run
