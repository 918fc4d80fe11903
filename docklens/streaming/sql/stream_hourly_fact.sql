-- However the rows are batched, the stream ends with the full hourly fact.
-- uses: fct_station_status_hourly
SELECT * FROM fct_station_status_hourly
