-- The stations of the latest hour, emptiest first.
-- uses: latest_report_hour
SELECT row_number() OVER (ORDER BY occupancy_rate NULLS LAST, station_id) AS row_no,
       station_id, station_name, capacity, available_bikes, occupancy, occupancy_rate
FROM latest_report_hour
