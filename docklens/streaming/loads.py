"""Streaming jobs that append to warehouse tables with exactly-once semantics.

A duplicate has the same id and ``fetched_at`` as the original, so it can be detected by reading only
the stored rows in the batch's date partitions and id range. This works across batches and restarts
without unbounded streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from docklens.functions.clock import to_calendar_date
from docklens.operators.normalize import normalize_text
from docklens.operators.shares import BUCKET_COLUMN, bucket_by_day
from docklens.operators.skew import broadcast_if_small
from docklens.plans.ingest import decoding
from docklens.runtime import cached, run_concurrently
from docklens.sources.documents import open_documents, set_aside, select_staged_records
from docklens.sources.feeds import STATUS_FEED
from docklens.sources.polls import Polls
from docklens.sources.tables import DailyTable


def ingest_status(
    documents: DataFrame, target: DailyTable, rejects: DailyTable
) -> DataStreamWriter:
    """Ingest records from landed status documents, keeping all fields and accepting arbitrarily late data.

    Invalid input is written to ``rejects``. A stream's split size is fixed at startup, so start
    streams that read compressed documents inside :func:`docklens.runtime.small_splits`.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        spark = batch_df.sparkSession
        key_ranges, polls = run_concurrently(
            spark,
            lambda: _collect_daily_key_ranges(batch_df, "poll_id"),
            Polls(batch_df).documents,
        )
        with decoding(
            open_documents(polls), STATUS_FEED, target.columns()
        ) as decoded_df, cached(decoded_df):
            run_concurrently(
                spark,
                lambda: _append_new_rows(
                    target,
                    normalize_text(select_staged_records(decoded_df)),
                    "poll_id",
                    key_ranges,
                ),
                lambda: _append_new_rows(
                    rejects, set_aside(decoded_df), "poll_id", key_ranges
                ),
            )

    return documents.writeStream.foreachBatch(process_batch)


def deduplicate_status(status: DataFrame, target: DailyTable) -> DataStreamWriter:
    """Append each ``record_id`` once, dropping duplicates within and across batches."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        df = batch_df.withColumn("_stored", F.lit(False))
        existing_df = _read_overlapping_rows(
            target, "record_id", _collect_daily_key_ranges(batch_df, "record_id")
        )
        if existing_df is not None:
            existing_keys_df = existing_df.select(
                "record_id", "station_id", "fetched_at", F.lit(True).alias("_stored")
            )
            df = df.unionByName(existing_keys_df, allowMissingColumns=True)
        df = bucket_by_day(df, "station_id", "fetched_at").distinct()
        df = df.withColumn(
            "_stored",
            F.max("_stored").over(Window.partitionBy("record_id", BUCKET_COLUMN)),
        )
        target.append(df.filter(~F.col("_stored")).drop("_stored", BUCKET_COLUMN))

    return status.writeStream.foreachBatch(process_batch)


def _append_new_rows(
    target: DailyTable, rows: DataFrame, key_column: str, key_ranges: list[Row]
) -> None:
    existing_df = _read_overlapping_rows(target, key_column, key_ranges)
    if existing_df is not None:
        rows = rows.join(
            broadcast_if_small(existing_df.select(key_column).distinct()),
            key_column,
            "left_anti",
        )
    target.append(target.gathered(rows, [row.day for row in key_ranges]))


def _read_overlapping_rows(
    target: DailyTable, key_column: str, key_ranges: list[Row]
) -> DataFrame | None:
    """Read stored rows in the batch's partitions and key range, or None for an empty batch or missing table."""
    if not key_ranges or not target.exists():
        return None
    in_range = F.col(key_column).between(
        min(row.lowest for row in key_ranges), max(row.highest for row in key_ranges)
    )
    return target.read_partitions([row.day for row in key_ranges]).filter(in_range)


def _collect_daily_key_ranges(batch_df: DataFrame, key_column: str) -> list[Row]:
    """Collect the minimum (``lowest``) and maximum (``highest``) key for each ``day`` in the batch."""
    by_day = batch_df.groupBy(to_calendar_date("fetched_at").alias("day"))
    ranges_df = by_day.agg(
        F.min(key_column).alias("lowest"), F.max(key_column).alias("highest")
    )
    return ranges_df.withColumn("day", F.col("day").cast("string")).collect()
