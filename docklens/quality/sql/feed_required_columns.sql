-- Required keys that no record of a document has.
-- uses: document_keys
SELECT feed, poll_id, missing_column, system_id, fetched_at, record_count
FROM (
    SELECT *, unnest(if(feed = 'info', ['station_id', 'name', 'lat', 'lon', 'capacity'],
                        ['station_id', 'num_bikes_available', 'num_docks_available',
                         'is_installed', 'is_renting', 'is_returning'])) AS missing_column
    FROM document_keys
)
WHERE NOT list_contains(keys, missing_column)
