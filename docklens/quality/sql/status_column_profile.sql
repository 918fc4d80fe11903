-- Daily statistics of each numeric status column.
SELECT fetched_at::DATE AS fetch_date, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value,
       quantile_disc(value, 0.5) AS median_value
FROM raw_station_status UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    num_bikes_available, num_docks_available, num_bikes_disabled, is_installed, is_renting, is_returning, last_reported))
GROUP BY ALL
