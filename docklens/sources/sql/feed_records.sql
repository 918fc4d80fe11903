-- Each record of a usable document; station_id is null where the record has no valid one.
-- uses: feed_documents
SELECT *,
       CASE WHEN json_type(record, '$.station_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN json_extract_string(record, '$.station_id') END AS station_id
FROM (
    SELECT feed, system_id, poll_id, fetched_at, landed_at,
           (generate_subscripts(records, 1) - 1)::INTEGER AS list_index, unnest(records) AS record
    FROM feed_documents
)
