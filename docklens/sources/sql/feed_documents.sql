-- Each poll of both feeds once, with its station list if it is usable.
WITH landed AS (
    SELECT 'info' AS feed, * FROM station_info_feed
    UNION ALL
    SELECT 'status' AS feed, * FROM station_status_feed
),
polls AS (
    SELECT *, count(*) AS deliveries FROM landed GROUP BY ALL
),
parsed AS (
    SELECT *, CASE WHEN http_status < 400 AND json_valid(body) THEN json_extract(body, '$.data.stations') END AS list
    FROM polls
)
SELECT feed, poll_id, system_id, fetched_at, landed_at, http_status, deliveries,
       CASE WHEN json_type(list) = 'ARRAY' THEN json_extract(list, '$[*]') END AS records
FROM parsed
