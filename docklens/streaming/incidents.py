"""Streaming jobs that detect stockouts (no bikes available) and silences (gaps in a station's reporting).

Both jobs sessionize rows by station. Spark's session windows require a watermark, which would drop
late rows. Persisting spans instead allows arbitrarily late rows to extend or merge sessions.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from docklens.functions.clock import (
    MICROS_PER_SECOND,
    to_calendar_date,
    timestamp_ntz_literal,
    micros_between,
)
from docklens.functions.columns import floor_divide
from docklens.operators.spans import events_to_spans, merge_spans
from docklens.plans.totals import merge_batch
from docklens.runtime import reliable_checkpoint
from docklens.sources.tables import DailyTable, Table

STOCKOUT_GAP = timedelta(minutes=90)
SILENCE_THRESHOLD = timedelta(hours=3)


def track_stockouts(
    status_df: DataFrame, spans_table: DailyTable, gap: timedelta = STOCKOUT_GAP
) -> DataStreamWriter:
    """Maintain sessions of zero-bike rows, split at midnight so that a batch rewrites only the affected days.

    ``spans_table`` is partitioned by ``first_at``. Use :func:`stockout_sessions` to get the full sessions.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spans = events_to_spans(batch_df, ["station_id"], "fetched_at")
        merge_batch(
            spans_table,
            batch_id,
            spans,
            functools.partial(_merge_spans_by_day, gap=gap),
            to_calendar_date("first_at"),
        )

    return status_df.filter(F.col("num_bikes_available") == 0).writeStream.foreachBatch(
        process_batch
    )


def stockout_sessions(
    daily_spans_df: DataFrame, gap: timedelta = STOCKOUT_GAP
) -> DataFrame:
    """Merge the stored daily spans across midnight into full sessions, including open sessions."""
    return merge_spans(daily_spans_df, ["station_id"], gap).select(
        "station_id",
        F.col("first_at").alias("first_empty_at"),
        F.col("last_at").alias("last_empty_at"),
        "observations",
    )


@dataclass(frozen=True)
class SilenceAlerts:
    """Silence alert tables, laid out so that a batch only rewrites partitions from its earliest date onward.

    ``closed`` stores each station's reporting spans, partitioned by the date of ``first_at``. A span
    that ends a silence holds the alert for it. ``open`` stores each station's last-seen time, with an
    alert if it lags the latest row across all stations by more than the threshold.
    """

    closed: DailyTable
    open: Table

    def read(self) -> DataFrame:
        """Read all alerts. ``resumed_at`` is null for ongoing silences."""
        closed_df = self.closed.read().withColumnRenamed("first_at", "resumed_at")
        alerts_df = closed_df.unionByName(
            self.open.read(), allowMissingColumns=True
        ).filter("silent_seconds IS NOT NULL")
        return alerts_df.select(
            "station_id", "last_seen_at", "resumed_at", "silent_seconds"
        )


def track_silences(
    status_df: DataFrame,
    alerts: SilenceAlerts,
    threshold: timedelta = SILENCE_THRESHOLD,
) -> DataStreamWriter:
    """Maintain an alert for each gap in a station's reporting that exceeds ``threshold``.

    A late row that falls within a gap merges or extends spans, which retracts or updates the
    alert. Processing is idempotent, so batches are safe to retry.
    """

    def with_silent_seconds(df: DataFrame, end_time: Column) -> DataFrame:
        gap_seconds = floor_divide(
            micros_between("last_seen_at", end_time), MICROS_PER_SECOND
        )
        return df.withColumn(
            "silent_seconds",
            F.when(end_time > F.col("last_seen_at") + F.lit(threshold), gap_seconds),
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        first_day = min(
            alerts.closed.partitions_of(batch_df.selectExpr("fetched_at AS first_at")),
            default=None,
        )
        if first_day is None and alerts.open.exists():
            return
        start_time = datetime.fromisoformat(first_day or str(date.min))
        spans = _with_stored_spans(
            events_to_spans(batch_df, ["station_id"], "fetched_at"), alerts, start_time
        )
        last_seen_at = F.lag("last_at").over(
            Window.partitionBy("station_id").orderBy("first_at")
        )
        merged_df = _merge_spans_by_day(spans, threshold).drop("observations")
        lagged_df = reliable_checkpoint(
            merged_df.withColumn("last_seen_at", last_seen_at)
        )
        updates_df = with_silent_seconds(
            lagged_df.filter(F.col("first_at") >= timestamp_ntz_literal(start_time)),
            F.col("first_at"),
        )
        alerts.closed.replace_partitions(alerts.closed.gathered(updates_df))
        last_seen_df = lagged_df.groupBy("station_id").agg(
            F.max("last_at").alias("last_seen_at")
        )
        alerts.open.replace(
            with_silent_seconds(
                last_seen_df, last_seen_df.select(F.max("last_seen_at")).scalar()
            )
        )

    return status_df.writeStream.foreachBatch(process_batch)


def _with_stored_spans(
    spans: DataFrame, alerts: SilenceAlerts, start_time: datetime
) -> DataFrame:
    """Add spans stored since ``start_time`` (a midnight), and last-seen times including each station's latest before it."""
    last_seen_dfs = [alerts.open.read()] if alerts.open.exists() else []
    if alerts.closed.exists():
        recent_df = alerts.closed.read_from(start_time)
        spans = spans.unionByName(
            recent_df.select("station_id", "first_at", "last_at"),
            allowMissingColumns=True,
        )
        last_seen_dfs.append(recent_df.filter("last_seen_at IS NOT NULL"))
    last_seen_spans = (
        events_to_spans(df, ["station_id"], "last_seen_at") for df in last_seen_dfs
    )
    return functools.reduce(DataFrame.unionByName, last_seen_spans, spans)


def _merge_spans_by_day(spans: DataFrame, gap: timedelta) -> DataFrame:
    return merge_spans(
        spans.withColumn("day", to_calendar_date("first_at")),
        ["station_id", "day"],
        gap,
    ).drop("day")
