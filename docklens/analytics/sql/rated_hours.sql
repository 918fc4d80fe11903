-- The report rows whose rate was measured.
-- uses: regional_report
SELECT * FROM regional_report WHERE capacity > 0 AND occupancy_rate IS NOT NULL
