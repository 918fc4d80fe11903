-- Polls by verdict per feed, system and day.
-- uses: feed_documents
SELECT feed, system_id, fetched_at::DATE AS fetch_date, count(*) AS polls, sum(deliveries - 1)::BIGINT AS copies,
       count(*) FILTER (http_status IS NULL) AS no_response,
       count(*) FILTER (http_status >= 400) AS http_errors,
       count(*) FILTER (http_status < 400 AND records IS NULL) AS malformed,
       count(*) FILTER (len(records) = 0) AS empty_lists,
       count(*) FILTER (len(records) > 0) AS good_polls,
       coalesce(sum(len(records)), 0)::BIGINT AS record_count,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS late_polls
FROM feed_documents
GROUP BY ALL
