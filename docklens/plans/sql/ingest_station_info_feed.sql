-- The records of each system's newest document that lists stations.
-- uses: feed_documents, staged_listing_records
SELECT *
FROM staged_listing_records
WHERE poll_id IN (
    SELECT arg_max(poll_id, (fetched_at, poll_id))
    FROM feed_documents
    WHERE feed = 'info' AND len(records) > 0
    GROUP BY system_id
)
