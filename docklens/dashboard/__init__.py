"""Queries for the operations dashboard, all based on the station report."""
