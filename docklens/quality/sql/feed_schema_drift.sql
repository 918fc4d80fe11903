-- Keys that only one of two consecutive documents of a system has.
-- uses: document_keys
WITH paired AS (
    SELECT *, lag(keys) OVER polls AS keys_before, lag(poll_id) OVER polls AS previous_poll_id
    FROM document_keys
    WINDOW polls AS (PARTITION BY feed, system_id ORDER BY fetched_at, poll_id)
)
SELECT feed, poll_id, key_name, if(list_contains(keys, key_name), 'added', 'dropped') AS change_type,
       system_id, fetched_at, previous_poll_id
FROM (SELECT *, unnest(list_distinct(list_concat(keys, keys_before))) AS key_name FROM paired)
WHERE list_contains(keys, key_name) <> list_contains(keys_before, key_name)
