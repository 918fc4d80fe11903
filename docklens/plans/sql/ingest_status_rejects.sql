-- Every status document that gives no records, and every record without a station_id.
-- uses: feed_documents, feed_records
SELECT system_id, poll_id, NULL::INTEGER AS list_index, fetched_at, landed_at,
       CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status >= 400 THEN 'http_error'
            WHEN records IS NULL THEN 'malformed' ELSE 'empty_list' END AS reason
FROM feed_documents
WHERE feed = 'status' AND coalesce(len(records), 0) = 0
UNION ALL
SELECT system_id, poll_id, list_index, fetched_at, landed_at, 'no_station_id'
FROM feed_records
WHERE feed = 'status' AND station_id IS NULL
