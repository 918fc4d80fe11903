-- The fifty largest stations of the latest hour inside the home view.
-- uses: latest_report_hour
SELECT (row_number() OVER (ORDER BY capacity DESC NULLS LAST, station_id))::INTEGER AS row_no,
       station_id, lat, lon, capacity, station_status, point_color
FROM latest_report_hour
WHERE lat BETWEEN 45.99 AND 46.05 AND lon BETWEEN -30.01 AND -29.40
QUALIFY row_no <= 50
