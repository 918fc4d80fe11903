"""Skew-tolerant window functions over each key's ordered rows, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklens.functions.columns import ColumnOrName
from docklens.llm.frames import store
from docklens.operators.skew import find_hot_keys


def add_position_and_previous(
    df: DataFrame, key: str, order_by: Sequence[ColumnOrName], value: Column
) -> DataFrame:
    """Add ``position`` (zero-based index within the key) and ``previous`` (last preceding non-null ``value``).

    Hot keys, which have too many rows for one task, are range-partitioned by ``order_by``. Each range
    is processed independently, then corrected with the row count and last non-null value of the
    preceding ranges. Null is treated as a regular key.
    """
    key_hash = F.xxhash64(key)
    hot_key_hashes = find_hot_keys(df.select(key_hash.alias("key_hash")), "key_hash")
    if not hot_key_hashes:
        return _add_window_columns(df, [key], order_by, value)

    # Materialized row ids let identical rows be split across ranges, consistently across task retries.
    hot_rows = store(
        df.filter(key_hash.isin(hot_key_hashes)).withColumn(
            "_row", F.monotonically_increasing_id()
        )
    )
    partitioned = store(
        hot_rows.repartitionByRange(key, *order_by, "_row").withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partial_results = _add_window_columns(
        partitioned.withColumn("_part", F.struct(key, "_range")),
        ["_part"],
        [*order_by, "_row"],
        value,
    )

    range_summaries = partial_results.groupBy("_part").agg(
        F.count("*").alias("size"),
        F.max_by(value, F.when(value.isNotNull(), F.col("position"))).alias("last"),
    )
    preceding_ranges = (
        Window.partitionBy(F.col("_part")[key])
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Small enough to broadcast: at most one row per range and hot key.
    range_corrections = range_summaries.select(
        "_part",
        F.sum("size").over(preceding_ranges).alias("_offset"),
        F.last("last", True).over(preceding_ranges).alias("_carried"),
    )
    hot_results = partial_results.join(F.broadcast(range_corrections), "_part").select(
        *df.columns,
        (F.col("position") + F.coalesce("_offset", F.lit(0))).alias("position"),
        F.coalesce("previous", "_carried").alias("previous"),
    )
    return _add_window_columns(
        df.filter(~key_hash.isin(hot_key_hashes)), [key], order_by, value
    ).unionByName(hot_results)


def _add_window_columns(
    df: DataFrame, keys: list[str], order_by: Sequence[ColumnOrName], value: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    position = F.row_number().over(window).cast("bigint") - 1
    previous = F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns({"position": position, "previous": previous})
