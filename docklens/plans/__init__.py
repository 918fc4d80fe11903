"""Batch jobs that load landed documents through staging and the warehouse into the station marts."""
