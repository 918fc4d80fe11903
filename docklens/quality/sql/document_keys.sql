-- The top-level keys found in each document that lists stations.
-- uses: feed_documents
SELECT feed, poll_id, system_id, fetched_at, len(records) AS record_count,
       list_distinct(flatten([json_keys(record) FOR record IN records])) AS keys
FROM feed_documents
WHERE len(records) > 0
