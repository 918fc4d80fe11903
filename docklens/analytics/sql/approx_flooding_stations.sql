-- Stations with at least one percent of a day's rows.
SELECT fetched_at::DATE AS fetch_date, station_id, count(*) AS approx_rows,
       (sum(count(*)) OVER (PARTITION BY fetch_date))::BIGINT AS day_rows
FROM raw_station_status
GROUP BY fetch_date, station_id
QUALIFY approx_rows * 100 >= day_rows
