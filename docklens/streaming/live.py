"""Live tables under one storage folder, and the streaming jobs that update them from status rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from docklens.plans.storage import BY_STATION, Storage
from docklens.sources.tables import DailyTable, VersionedTable
from docklens.streaming import incidents, marts
from docklens.streaming.runner import Job

JOB_NAMES = ("fact", "report", "current", "stockouts", "silences")

_STATION_SPAN_KEYS = ("station_id", "first_at")


class LiveMarts:
    """Streaming equivalents of the batch models, plus the streaming-only incident tables.

    The report is joined to ``dimension_df`` if given. Otherwise, the stored dimension is reloaded for each batch.
    """

    def __init__(self, storage: Storage, dimension_df: DataFrame | None = None) -> None:
        def build_spans_table(name: str) -> DailyTable:
            return DailyTable(
                storage.spark,
                storage.path("live", name),
                _STATION_SPAN_KEYS,
                time="first_at",
            )

        self._read_dimension = (
            storage.dimension.read if dimension_df is None else lambda: dimension_df
        )
        self.fact = storage.hour_table("live", "station_status_hourly")
        self.report = storage.hour_table("live", "station_metrics")
        current_path = storage.path("live", "current_station_status")
        self.current = VersionedTable(
            storage.spark, current_path, BY_STATION, version="rows_seen"
        )
        self.stockouts = build_spans_table("stockouts")
        self.alerts = incidents.SilenceAlerts(
            build_spans_table("closed_silences"),
            storage.table("live", "open_silences", BY_STATION),
        )

    def job(self, name: str) -> Job:
        """Return the named job (one of ``JOB_NAMES``) as a callable that takes a stream of status rows."""
        jobs: dict[str, Job] = {
            "fact": lambda status_df: marts.maintain_fact(status_df, self.fact),
            "report": lambda status_df: marts.maintain_report(
                status_df, self._read_dimension, self.report
            ),
            "current": lambda status_df: marts.maintain_current_status(
                status_df, self.current
            ),
            "stockouts": lambda status_df: incidents.track_stockouts(
                status_df, self.stockouts
            ),
            "silences": lambda status_df: incidents.track_silences(
                status_df, self.alerts
            ),
        }
        return jobs[name]
