-- What each load call moves and leaves, as multiples of its source's size.
SELECT call_no, loader, loads * source_rows AS rows_loaded, holds * source_rows AS target_rows
FROM (
    SELECT *, if(loader = 'incremental',
                 (SELECT count(*) FROM raw_station_status), (SELECT count(*) FROM raw_station_info)) AS source_rows
    FROM (VALUES (1, 'full', 1, 1), (2, 'full', 1, 1), (3, 'incremental', 1, 1), (4, 'incremental', 0, 1),
                 (5, 'generic', 1, 1), (6, 'generic', 1, 2), (7, 'generic', 1, 1), (8, 'generic', 0, 1))
         AS calls(call_no, loader, loads, holds)
)
