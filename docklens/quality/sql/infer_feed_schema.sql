-- Every path to a non-null leaf, with the narrowest type that fits its values.
-- uses: feed_records
WITH RECURSIVE nodes(feed, path, value) AS (
    SELECT feed, []::VARCHAR[], record FROM feed_records
    UNION ALL
    SELECT feed, list_append(path, key), value -> key
    FROM (SELECT *, unnest(json_keys(value)) AS key FROM nodes)
)
SELECT feed, array_to_string(path, '.') AS column_path,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            ELSE 'string' END AS column_type,
       bool_or(kind = 'ARRAY') AS holds_json, count(*) AS filled_records, feed_records
FROM (SELECT feed, path, json_type(value) AS kind FROM nodes WHERE len(path) > 0)
JOIN (SELECT feed, count(*) AS feed_records FROM feed_records GROUP BY feed) USING (feed)
WHERE kind NOT IN ('NULL', 'OBJECT')
GROUP BY feed, column_path, feed_records
