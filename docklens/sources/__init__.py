"""Data sources and storage: landed feeds, source tables and stored tables."""
