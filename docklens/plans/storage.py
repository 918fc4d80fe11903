"""Table definitions for the ``staging``, ``warehouse`` and ``marts`` layers under one storage root."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from docklens.functions.occupancy import station_hour_key
from docklens.plans.catalog import COLUMN_DESCRIPTIONS, DIMENSION, FACT, REPORT, Model
from docklens.plans.models import HOUR_KEY
from docklens.runtime import new_workspace
from docklens.sources.tables import DailyTable, Table

INFO_TABLE = "raw_station_info"
STATUS_TABLE = "raw_station_status"

BY_STATION = ("station_id",)
BY_STATION_POLL = ("station_id", "fetched_at")
BY_STATION_HOUR = ("station_id", "hour_ts")


class Storage:
    """Table paths and layouts. Nothing is created until a job writes."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

        self.staged_info = Table(spark, self.path("staging", INFO_TABLE), BY_STATION)
        self.staged_status = self.poll_table(
            "staging", STATUS_TABLE, split_by=["outcome"]
        )

        self.info = Table(spark, self.path("warehouse", INFO_TABLE), BY_STATION)
        self.status = self.poll_table("warehouse", STATUS_TABLE)
        self.rejects = DailyTable(
            spark,
            self.path("warehouse", "rejected_status"),
            ["poll_id"],
            time="fetched_at",
        )

        self.dimension = Table(
            spark,
            self.path("marts", DIMENSION.name),
            BY_STATION,
            **_model_metadata(DIMENSION),
        )
        self.fact = self.hour_table("marts", FACT.name, **_model_metadata(FACT))
        self.report = self.hour_table("marts", REPORT.name, **_model_metadata(REPORT))
        self.models = {DIMENSION: self.dimension, FACT: self.fact, REPORT: self.report}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Storage:
        """Return empty storage rooted at a new directory in the cluster's shared scratch space."""
        return cls(spark, new_workspace(spark, "storage"))

    def path(self, layer: str, name: str) -> str:
        """Return a table's path. The name must be a plain identifier to prevent path traversal."""
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
            raise ValueError(f"not a table name: {name!r}")
        return f"{self.root}/{layer}/{name.lower()}"

    def table(self, layer: str, name: str, order_by: tuple[str, ...] = ()) -> Table:
        """Return an unpartitioned table."""
        return Table(self.spark, self.path(layer, name), order_by)

    def poll_table(self, layer: str, name: str, **options) -> DailyTable:
        """Return a date-partitioned table at station-poll grain."""
        return DailyTable(
            self.spark,
            self.path(layer, name),
            BY_STATION_POLL,
            time="fetched_at",
            **options,
        )

    def hour_table(self, layer: str, name: str, **options) -> DailyTable:
        """Return a date-partitioned table at station-hour grain."""
        path = self.path(layer, name)
        computed_columns = {HOUR_KEY: station_hour_key}
        return DailyTable(
            self.spark,
            path,
            BY_STATION_HOUR,
            time="hour_ts",
            computed=computed_columns,
            **options,
        )


def _model_metadata(model: Model) -> dict:
    return {
        "description": model.description,
        "column_descriptions": COLUMN_DESCRIPTIONS,
    }
