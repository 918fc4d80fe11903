"""Incremental aggregation that handles late and out-of-order rows by storing mergeable totals.

A mean cannot be updated incrementally, but a sum and a count can. New rows are merged into their
partitions, so earlier source rows never need to be reprocessed.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklens.functions.clock import (
    epoch_hours,
    truncate_to_hour,
    timestamp_ntz_literal,
)
from docklens.functions.occupancy import station_hour_key
from docklens.operators.shares import BUCKET_COLUMN, bucket_by_day
from docklens.plans.models import FACT_COLUMNS, HOUR_KEY
from docklens.sources.folders import Folder
from docklens.sources.tables import DailyTable, PartitionedTable

_ADDITIVE_COLUMNS = (
    "bikes_sum",
    "bikes_count",
    "docks_sum",
    "docks_count",
    "source_rows",
)
TOTAL_COLUMNS = (*_ADDITIVE_COLUMNS, "first_batch", "last_batch")


def merge_batch(
    table: PartitionedTable,
    batch_no: int,
    batch: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    period: Column,
    laid_out: bool = False,
) -> None:
    """Merge a numbered batch into a table exactly once, overwriting only the affected partitions.

    Existing rows are re-aggregated only if their ``period``, such as an hour, occurs in the batch.
    The other rows in those partitions are copied without a shuffle.

    ``combine`` receives the union of existing and new rows, with the batch's columns plus
    ``last_batch``. It must preserve each row's period and keep the maximum ``last_batch``. Each
    partition is replaced as a whole, so a retry skips those that already contain this batch.
    Set ``laid_out`` to skip repartitioning when ``combine`` returns rows already grouped by partition.
    """
    batch = batch.withColumn("last_batch", F.lit(batch_no).cast("bigint"))
    if not table.exists():
        merged = combine(batch)
        table.replace_partitions(merged if laid_out else table.gathered(merged))
        return
    partition_by_period = dict(
        batch.select(period, table.partition().cast("string")).distinct().collect()
    )
    committed_partitions = _partitions_with_batch(
        table, set(partition_by_period.values()), batch_no
    )
    pending_partitions = set(partition_by_period.values()) - committed_partitions
    if not pending_partitions:
        return
    is_pending = period.isin(
        [
            value
            for value, partition in partition_by_period.items()
            if partition in pending_partitions
        ]
    )
    existing = table.read_partitions(pending_partitions)
    merged = combine(
        batch.filter(is_pending).unionByName(
            existing.filter(is_pending).select(*batch.columns)
        )
    )
    table.replace_partitions(
        (
            merged if laid_out else table.gathered(merged, pending_partitions)
        ).unionByName(existing.filter(~is_pending))
    )


def merge_status_batch(
    table: DailyTable,
    batch_no: int,
    status: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Merge a batch of status rows into the hourly totals.

    ``transform`` derives extra columns from the totals. It must preserve their partitioning by day.
    """
    totals = to_hourly_totals(status, batch_no)
    hour = epoch_hours("hour_ts")
    merge_batch(
        table,
        batch_no,
        totals,
        lambda df: transform(combine_hourly_totals(df)),
        hour,
        laid_out=True,
    )


def _partitions_with_batch(
    table: PartitionedTable, partitions: set[str], batch_no: int
) -> set[str]:
    current_or_newer = table.read_partitions(partitions).filter(
        F.col("last_batch") >= batch_no
    )
    latest_batches = dict(
        current_or_newer.groupBy(table.partition().cast("string"))
        .agg(F.max("last_batch"))
        .collect()
    )
    if max(latest_batches.values(), default=batch_no) > batch_no:
        raise ValueError(
            f"{table.path} is past batch {batch_no}; a table cannot outlive its job's stored progress"
        )
    return set(latest_batches)


def to_hourly_totals(status: DataFrame, batch_no: int) -> DataFrame:
    """Convert each status row to a single-row partial aggregate for its station-hour."""
    bikes = F.col("num_bikes_available")
    docks = F.col("num_docks_available")
    return status.select(
        "station_id",
        truncate_to_hour("fetched_at").alias("hour_ts"),
        bikes.cast("double").alias("bikes_sum"),
        bikes.isNotNull().cast("bigint").alias("bikes_count"),
        docks.cast("double").alias("docks_sum"),
        docks.isNotNull().cast("bigint").alias("docks_count"),
        F.col("last_reported").alias("last_reported_ts"),
        F.lit(1).cast("bigint").alias("source_rows"),
        F.lit(batch_no).cast("bigint").alias("first_batch"),
    )


def combine_hourly_totals(totals: DataFrame) -> DataFrame:
    """Aggregate to one row per station-hour, with the fact columns followed by their underlying totals."""
    bucketed = bucket_by_day(totals, "station_id", "hour_ts")
    combined = bucketed.groupBy(BUCKET_COLUMN, "station_id", "hour_ts").agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS),
        F.max("last_reported_ts").alias("last_reported_ts"),
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    )
    return combined.withColumns(
        {
            "avg_bikes_available": F.try_divide("bikes_sum", "bikes_count"),
            "avg_docks_available": F.try_divide("docks_sum", "docks_count"),
            HOUR_KEY: station_hour_key(),
        }
    ).select(*FACT_COLUMNS, *TOTAL_COLUMNS)


def merge_new_status(staged: DataFrame, fact: DailyTable, progress_dir: str) -> int:
    """Merge all rows staged since the last run, including late ones, into the fact table and return the run number.

    Each run records its ``staged_at`` range in ``progress_dir`` before merging, and writes a commit
    marker afterwards. An interrupted run is first retried with the same range.
    """
    progress = Folder(fact.spark, progress_dir)
    run_no = sum(name.endswith(".json") for name in progress.names())
    high_water_mark = None
    if run_no:
        span = json.loads(progress.read_text(f"{run_no}.json"))
        if not progress.has(f"{run_no}.done"):
            _merge_span(staged, fact, progress, run_no, span)
        high_water_mark = span["until"]

    max_staged_at = (
        _filter_staged_after(staged, high_water_mark).agg(F.max("staged_at")).first()[0]
    )
    span = {
        "after": high_water_mark,
        "until": max_staged_at.isoformat() if max_staged_at else high_water_mark,
    }
    progress.write_text(f"{run_no + 1}.json", json.dumps(span))
    _merge_span(staged, fact, progress, run_no + 1, span)
    return run_no + 1


def _filter_staged_after(staged: DataFrame, cutoff: str | None) -> DataFrame:
    return (
        staged.filter(
            F.col("staged_at") > timestamp_ntz_literal(datetime.fromisoformat(cutoff))
        )
        if cutoff
        else staged
    )


def _merge_span(
    staged: DataFrame, fact: DailyTable, progress: Folder, run_no: int, span: dict
) -> None:
    upper_bound = (
        timestamp_ntz_literal(datetime.fromisoformat(span["until"]))
        if span["until"]
        else None
    )
    batch = _filter_staged_after(staged, span["after"]).filter(
        F.col("staged_at") <= upper_bound
    )
    merge_status_batch(fact, run_no, batch)
    progress.write_text(f"{run_no}.done", "")
