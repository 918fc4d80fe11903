"""Time-series availability analytics over the station report, the hourly fact table and individual readings."""
