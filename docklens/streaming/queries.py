"""Named queries that replay a data directory through the streaming jobs and return their output tables."""

from __future__ import annotations

import functools
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docklens.plans.models import FACT_COLUMNS, REPORT_COLUMNS, build_station_dimension
from docklens.plans.storage import Storage
from docklens.runtime import small_splits
from docklens.sources.datasets import read_info, read_status, status_path
from docklens.sources.feeds import DOCUMENT_SCHEMA, INFO_FEED, STATUS_FEED, Feed
from docklens.streaming import incidents, loads
from docklens.streaming.live import LiveMarts
from docklens.streaming.runner import Job, large_state, replay, stream_table

# Maximum time a staged row can lag the latest poll and still be included in a watermarked window.
ALLOWED_LATENESS = timedelta(days=14)

_COMMON_COLUMNS = ("station_id", "fetched_at", "staged_at")
_AVAILABILITY_COLUMNS = ("num_bikes_available", "num_docks_available", "last_reported")


def _stream_status(spark: SparkSession, data_dir: str, job: Job, *columns: str) -> None:
    schema = read_status(spark, data_dir).select(*_COMMON_COLUMNS, *columns).schema
    stream_table(spark, status_path(data_dir), schema, "staged_at", job)


def _stream_feed(spark: SparkSession, data_dir: str, feed: Feed, job: Job) -> None:
    path = f"{data_dir}/{feed.landing_name}.parquet"
    with small_splits(spark):
        stream_table(spark, path, StructType.fromDDL(DOCUMENT_SCHEMA), "landed_at", job)


def stream_status_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landed document exactly once across restarts and return the warehouse status table."""
    storage = Storage.scratch(spark)
    job = functools.partial(
        loads.ingest_status, target=storage.status, rejects=storage.rejects
    )
    _stream_feed(spark, data_dir, STATUS_FEED, job)
    return storage.status.read().select(
        "system_id",
        "poll_id",
        "list_index",
        *STATUS_FEED.core_schema().names,
        "fetched_at",
    )


def stream_drop_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the status stream and return the resulting rows."""
    target = Storage.scratch(spark).poll_table("warehouse", "distinct_station_status")
    schema = read_status(spark, data_dir).schema
    stream_table(
        spark,
        status_path(data_dir),
        schema,
        "staged_at",
        lambda stream_df: loads.deduplicate_status(stream_df, target),
    )
    return target.read()


def stream_hourly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly fact table, updated incrementally from the status stream."""
    marts = LiveMarts(Storage.scratch(spark))
    _stream_status(spark, data_dir, marts.job("fact"), *_AVAILABILITY_COLUMNS)
    return marts.fact.read().select(*FACT_COLUMNS)


def stream_station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station report, updated incrementally from the status stream."""
    marts = LiveMarts(
        Storage.scratch(spark), build_station_dimension(read_info(spark, data_dir))
    )
    _stream_status(spark, data_dir, marts.job("report"), *_AVAILABILITY_COLUMNS)
    return marts.report.read().select(*REPORT_COLUMNS)


def stream_stockout_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stockout sessions (periods when a station had no bikes) detected in the status stream."""
    marts = LiveMarts(Storage.scratch(spark))
    _stream_status(spark, data_dir, marts.job("stockouts"), "num_bikes_available")
    return incidents.stockout_sessions(marts.stockouts.read())


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for stations missing from the status stream for more than three hours."""
    marts = LiveMarts(Storage.scratch(spark))
    _stream_status(spark, data_dir, marts.job("silences"))
    return marts.alerts.read()
