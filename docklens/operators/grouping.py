"""Skew-resistant deduplication and group aggregates that never shuffle all of a key's rows to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklens.functions.columns import ColumnOrName, quoted

_NUM_SALT_BUCKETS = 1024


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts last by ``order_by``.

    Rows that tie on ``order_by`` must be exact duplicates. Partial aggregation reduces each key to
    one row per task before the shuffle. ``count_as`` names an output column for the row count per key.
    If that column already exists, its values are summed instead, with nulls counted as 1.
    """
    columns = [name for name in df.columns if name != count_as]
    value_cols = [quoted(name) for name in columns if name not in keys]
    count = (
        F.sum(F.coalesce(count_as, F.lit(1)))
        if count_as in df.columns
        else F.count("*")
    )
    count_exprs = [count.alias(count_as)] if count_as else []
    if len(order_by) == 1:
        # Aggregating each column separately allows column pruning and avoids a sort for numeric columns.
        last_values = [
            F.expr(f"max_by({name}, {quoted(order_by[0])}) AS {name}")
            for name in value_cols
        ]
        grouped = df.groupBy(*keys).agg(*last_values, *count_exprs)
    else:
        last_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
        grouped = df.groupBy(*keys).agg(last_row, *count_exprs).select("*", "_winner.*")
    return grouped.selectExpr(*map(quoted, columns), *([count_as] if count_as else []))


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **totals: tuple[Callable[[ColumnOrName], Column], ColumnOrName],
) -> DataFrame:
    """Add group aggregates to every row, like a window over ``keys`` but salted to handle skew.

    Each total is ``(function, value)``, where the function must be able to merge its own partial
    results: ``sum``, ``min`` or ``max``. Keys must not be null. ``salt_by`` names a column that
    varies within a group.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALT_BUCKETS))
    )
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items())
    )
    window = Window.partitionBy(*keys)
    final_aggs = partial_aggs.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in totals.items()}
    )
    return salted.join(final_aggs, [*keys, "_salt"]).select(
        *map(quoted, df.columns), *totals
    )
