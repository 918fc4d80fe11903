-- Each status row with the first replayed run that sees it, and the largest fetched_at that earlier runs saw.
WITH numbered AS (
    SELECT *, 1 + (staged_at > TIMESTAMP '2025-06-16 08:30:00')::INTEGER
                + (staged_at > TIMESTAMP '2025-06-20 17:30:00')::INTEGER AS run_no
    FROM raw_station_status
), marks AS (
    SELECT run_no, max(newest) OVER (ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM (SELECT run_no, max(fetched_at) AS newest FROM numbered GROUP BY run_no)
)
SELECT * FROM numbered JOIN marks USING (run_no)
