-- The incrementally built fact, with the backfilled days as a full build gives them.
-- uses: fct_hourly_incremental, fct_station_status_hourly
SELECT * FROM fct_hourly_incremental WHERE hour_ts::DATE NOT BETWEEN DATE '2025-06-13' AND DATE '2025-06-16'
UNION ALL
SELECT * FROM fct_station_status_hourly WHERE hour_ts::DATE BETWEEN DATE '2025-06-13' AND DATE '2025-06-16'
