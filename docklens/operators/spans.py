"""Sessionization using mergeable spans, each with ``first_at``, ``last_at`` and a count of ``observations``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docklens.functions.clock import epoch_micros
from docklens.functions.columns import floor_divide
from docklens.operators.sequences import run_number


def events_to_spans(
    events_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Convert each event to a zero-length span with one observation."""
    event_time = F.col(time_col)
    return events_df.select(
        *keys,
        event_time.alias("first_at"),
        event_time.alias("last_at"),
        F.lit(1).cast("bigint").alias("observations"),
    )


def merge_spans(spans_df: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge a key's spans that overlap or are at most ``gap`` apart, taking the maximum of any other columns.

    Spans that start in the same time bucket of length ``gap`` always belong to the same session, so
    they are pre-aggregated. The window then processes at most one row per key and time bucket.
    """
    max_cols = [
        name
        for name in spans_df.columns
        if name not in (*keys, "first_at", "observations")
    ]
    agg_exprs = [
        F.min("first_at").alias("first_at"),
        F.sum("observations").alias("observations"),
        *(F.max(name).alias(name) for name in max_cols),
    ]
    time_bucket = floor_divide(
        epoch_micros("first_at"), gap // timedelta(microseconds=1)
    )
    window = Window.partitionBy(*keys).orderBy("first_at")
    previous_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.groupBy(*keys, time_bucket.alias("_stretch"))
        .agg(*agg_exprs)
        .withColumn("_after_gap", F.col("first_at") > previous_max_end + F.lit(gap))
        .withColumn("_session", run_number(F.col("_after_gap"), window))
        .groupBy(*keys, "_session")
        .agg(*agg_exprs)
        .select(*spans_df.columns)
    )
