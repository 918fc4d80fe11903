"""Station-availability analytics for docked bike-share systems, on Apache Spark."""

__version__ = "0.1.0"
