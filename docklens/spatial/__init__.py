"""Spatial analysis of station proximity and its impact on riders."""
