"""As-of join, which the Spark DataFrame API does not provide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each row to its key's latest version at or before ``time_col``; unmatched rows get nulls.

    Both sides are unioned into one timeline per key, so the cost is one sort rather than a
    comparison of every row with every version. ``versions`` must be unique by key and time. Aggregate
    both sides to a fixed grain, such as hourly, first to bound the size of each window partition.
    """
    attributes = [name for name in versions.columns if name not in (*keys, time_col)]
    timeline = df.unionByName(
        versions.select(*keys, time_col, F.struct(*attributes).alias("_version")),
        allowMissingColumns=True,
    )
    is_left_row = F.col("_version").isNull()
    window = (
        Window.partitionBy(*keys)
        .orderBy(time_col, is_left_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = timeline.withColumn(
        "_match", F.last("_version", ignorenulls=True).over(window)
    )
    return matched.filter(is_left_row).select(*df.columns, "_match.*")
