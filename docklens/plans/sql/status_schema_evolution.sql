-- Staged status records with the keys that only some systems send, and the load that brought them.
-- uses: feed_values
SELECT poll_id, list_index, station_id,
       if(landed_at <= TIMESTAMP '2025-06-24 08:30:00', 1, 2) AS load_no,
       integers['num_docks_available'] AS num_docks_available,
       booleans['is_charging'] AS is_charging,
       CASE WHEN json_type(record, '$.power.source') = 'VARCHAR' THEN record ->> '$.power.source' END AS power_source,
       CASE WHEN json_type(record, '$.power.battery_pct') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (record ->> '$.power.battery_pct')::DOUBLE END AS power_battery_pct
FROM feed_values
WHERE feed = 'status'
