"""Data quality checks that report issues in the feeds and source tables, and where and when they began."""
