-- Each identified record with its top-level values sorted by JSON type into maps from key to value.
-- uses: feed_records
WITH entries AS (
    SELECT *, [{'key': k, 'kind': json_type(record -> k), 'json': record -> k, 'text': record ->> k}
               FOR k IN json_keys(record)] AS entry
    FROM feed_records
    WHERE station_id IS NOT NULL
)
SELECT * EXCLUDE (entry),
       map_from_entries([(e.key, e.text) FOR e IN entry IF e.kind = 'VARCHAR']) AS texts,
       map_from_entries([(e.key, try_cast(e.text AS BIGINT)) FOR e IN entry IF e.kind LIKE '%BIGINT']) AS integers,
       map_from_entries([(e.key, e.text::DOUBLE) FOR e IN entry IF e.kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')]) AS numbers,
       map_from_entries([(e.key, e.text::BOOLEAN) FOR e IN entry IF e.kind = 'BOOLEAN']) AS booleans,
       map_from_entries([
           (e.key, array_to_string([if(token IN (',', ':'), token || ' ', token)
                                    FOR token IN regexp_extract_all(e.json::VARCHAR, '"(?:[^"\\]|\\.)*"|.')], ''))
           FOR e IN entry IF e.kind = 'ARRAY'
       ]) AS lists
FROM entries
