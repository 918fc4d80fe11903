"""Bucket rows by day and key, so that one shuffle serves both an aggregation and the write to a daily table."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklens.functions.clock import to_calendar_date, epoch_hours
from docklens.functions.columns import quoted
from docklens.operators.skew import MAX_HOT_KEYS, broadcast_fraction, in_hash_sample
from docklens.runtime import reliable_checkpoint
from docklens.session import ROWS_PER_TASK

BUCKET_COLUMN = "_share"

# Fraction of rows sampled to detect frequent keys. Affects only how rows are shuffled, not the result.
_PROBED = 0.02
# If the input fits in this many tasks, sampling for frequent keys costs more than it saves.
_SMALL_TASK_COUNT = 4


def bucket_by_day(rows: DataFrame, key: str, time: str) -> DataFrame:
    """Add ``BUCKET_COLUMN`` to ``rows`` and repartition by it. Rows with the same key and hour share a bucket.

    A grouping or window that includes ``BUCKET_COLUMN`` needs no further shuffle. Each day's bucket count
    scales with its row count, so task memory does not grow with the table. A key's rows for one day stay in one
    bucket unless the key is hot. Frequent keys are dictionary-encoded for the shuffle, up to the broadcast limit.
    """
    rows_per_task = ROWS_PER_TASK.of(rows.sparkSession)
    output_cols = [*map(quoted, rows.columns), BUCKET_COLUMN]
    rows = rows.withColumn("_day", _epoch_day(time))
    sizes = dict(rows.groupBy("_day").count().collect())
    if sum(sizes.values()) <= rows_per_task:
        return rows.withColumnRenamed("_day", BUCKET_COLUMN).repartition(BUCKET_COLUMN)
    if sum(sizes.values()) <= _SMALL_TASK_COUNT * rows_per_task:
        return _deal(rows, key, time, sizes, []).select(output_cols)

    key_counts_df = (
        rows.select(F.col(key).alias("_key"))
        .sample(fraction=_PROBED, seed=0)
        .dropna()
        .groupBy("_key")
        .count()
    )
    key_counts_df = reliable_checkpoint(
        key_counts_df.withColumn("_no", F.monotonically_increasing_id())
    )
    hot_key_rows = (
        key_counts_df.filter(F.col("count") > _PROBED * rows_per_task)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    hot_keys = [row["_key"] for row in hot_key_rows]
    key_ids_df = key_counts_df.drop("count")
    if (fraction := broadcast_fraction(key_ids_df)) < 1:
        key_ids_df = key_ids_df.filter(
            in_hash_sample("_key", fraction) | F.col("_key").isin(hot_keys)
        )
    encoded_df = rows.join(
        F.broadcast(key_ids_df.withColumnRenamed("_key", key)), key, "left"
    )
    bucketed_df = _deal(encoded_df, key, time, sizes, hot_keys).join(
        F.broadcast(key_ids_df), "_no", "left"
    )
    return bucketed_df.withColumn(key, F.coalesce(key, "_key")).select(output_cols)


def dealt_with_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, time: str
) -> tuple[DataFrame, DataFrame]:
    """Bucket ``rows`` by day and key and co-partition ``lookup_df``, so joining on ``BUCKET_COLUMN`` and ``key`` needs no shuffle.

    The lookup is replicated once per span of days. A span is a single day unless that day has fewer rows
    than the lookup or a task, so the extra replicas never exceed the input row count. Requires no hot keys.
    """
    rows_per_task = ROWS_PER_TASK.of(rows.sparkSession)
    lookup_count = lookup_df.count()
    sizes = sorted(rows.groupBy(_epoch_day(time)).count().collect()) or [(0, 0)]
    span_by_day, span_sizes = {}, [0]
    for day, size in sizes:
        if span_sizes[-1] >= lookup_count and span_sizes[-1] + size > rows_per_task:
            span_sizes.append(0)
        span_by_day[day] = len(span_sizes) - 1
        span_sizes[-1] += size
    bucket_counts = [
        (span_size + lookup_count) // rows_per_task + 1 for span_size in span_sizes
    ]
    bucket_ranges = zip(
        itertools.accumulate(bucket_counts[:-1], initial=0), bucket_counts, strict=True
    )
    spans = F.expr(
        f"cast(array({', '.join(map(str, bucket_ranges))}) AS array<struct<first: int, shares: int>>)"
    )
    span_index = F.expr(
        f"map({', '.join(f'{day}, {span}' for day, span in span_by_day.items())})"
    )[_epoch_day(time)]

    def repartition_by_bucket(df: DataFrame, span: Column) -> DataFrame:
        bucket = F.col("_span.first") + F.pmod(F.hash(key), F.col("_span.shares"))
        return (
            df.withColumn("_span", span)
            .withColumn(BUCKET_COLUMN, bucket)
            .drop("_span")
            .repartitionById(sum(bucket_counts), BUCKET_COLUMN)
        )

    return repartition_by_bucket(
        rows, spans[F.coalesce(span_index, F.lit(0))]
    ), repartition_by_bucket(lookup_df, F.explode(spans)).hint("shuffle_hash")


def _epoch_day(time: str) -> Column:
    return F.coalesce(F.unix_date(to_calendar_date(time)), F.lit(0))


def _deal(
    rows: DataFrame, key: str, time: str, sizes: dict[int, int], busy: list
) -> DataFrame:
    """Repartition rows into the buckets of their ``_day``. Keys encoded in ``_no`` are set to null before the shuffle."""
    rows_per_task = ROWS_PER_TASK.of(rows.sparkSession)
    bucket_counts = [math.ceil(size / rows_per_task) for size in sizes.values()]
    bucket_ranges = zip(
        sizes,
        itertools.accumulate(bucket_counts[:-1], initial=0),
        bucket_counts,
        strict=True,
    )
    # In a streaming query, createDataFrame would make the query's cloned session the application's active one.
    day_buckets_df = rows.sparkSession.sql(
        f"VALUES {', '.join(map(str, bucket_ranges))}"
    ).toDF("_day", "_first", "_shares")
    salted_hash = F.hash(key, F.when(F.col(key).isin(busy), epoch_hours(time)))
    bucketed_df = rows.join(F.broadcast(day_buckets_df), "_day", "left")
    bucketed_df = bucketed_df.withColumn(
        BUCKET_COLUMN,
        F.coalesce(F.col("_first") + F.pmod(salted_hash, "_shares"), F.lit(0)),
    )
    if "_no" in rows.columns:
        bucketed_df = bucketed_df.withColumn(
            key, F.when(F.col("_no").isNull(), F.col(key))
        )
    return bucketed_df.drop(*day_buckets_df.columns).repartitionById(
        sum(bucket_counts), BUCKET_COLUMN
    )
