"""Skew-tolerant lag, lead and run detection over each key's timeline.

A window partitioned by key costs one shuffle and one sort, but would put a hot key's entire history
in one task. :func:`apply_over_timelines` therefore uses a :class:`Timeline` for regular keys and a
:class:`BlockedTimeline` for hot keys. Both offer the same operations with the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from docklens.functions.clock import MICROS_PER_SECOND, epoch_micros
from docklens.functions.columns import floor_divide
from docklens.operators.grouping import keep_last
from docklens.operators.lookup import join_lookup
from docklens.operators.skew import MAX_HOT_KEYS, find_hot_keys

_BLOCK_MICROS = 300 * MICROS_PER_SECOND


class Timeline:
    """Window operations partitioned by ``keys`` and sorted by ``order_by``, which starts with a timestamp column.

    All operations reuse that window's shuffle and sort, as does a downstream aggregation by key.
    """

    def __init__(self, keys: Sequence[str], order_by: Sequence[str]) -> None:
        self.keys = list(keys)
        self.order = list(order_by)
        self.time = order_by[0]

    def latest_versions(self, df: DataFrame, *version_cols: str) -> DataFrame:
        """Deduplicate on the key and order columns, keeping the highest version. The other operations require this."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order, *version_cols)
        sort_key = F.struct(*self.order)
        flagged_df = df.withColumn(
            "_superseded", F.lead(sort_key).over(window).eqNullSafe(sort_key)
        )
        return flagged_df.filter(~F.col("_superseded")).drop("_superseded")

    def with_attributes(self, df: DataFrame, attributes_df: DataFrame) -> DataFrame:
        """Left join a lookup table that has one row per key."""
        return df.join(attributes_df, self.keys, "left")

    def with_previous(self, df: DataFrame, *value_cols: str) -> DataFrame:
        """Add ``previous_<name>`` for each of ``value_cols``, null on a key's first row."""
        return self._with_neighbour(
            df, {f"previous_{name}": name for name in value_cols}, -1
        )

    def with_next(self, df: DataFrame, *value_cols: str) -> DataFrame:
        """Add ``next_<name>`` for each of ``value_cols``, null on a key's last row."""
        return self._with_neighbour(
            df, {f"next_{name}": name for name in value_cols}, 1
        )

    def runs(self, df: DataFrame, state_col: str) -> DataFrame:
        """Collapse a key's consecutive rows with the same non-null ``state_col`` into runs (gaps and islands).

        Each run has ``started_at``, a row count in ``rows`` and ``ended_at``, which is the start of
        the next run or null.
        """
        return _find_runs_per_group(df, self.keys, self.time, state_col).drop("_place")

    def _with_neighbour(
        self, df: DataFrame, source_cols: dict[str, str], offset: int
    ) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        return df.withColumns(
            {
                name: F.lead(source, offset).over(window)
                for name, source in source_cols.items()
            }
        )


class BlockedTimeline(Timeline):
    """A timeline for hot keys that first processes each five-minute block in its own window partition.

    Only the first and last row of each block then enter the per-key partition, so its size is
    bounded by the time range regardless of the key's event rate.
    """

    def latest_versions(self, df: DataFrame, *version_cols: str) -> DataFrame:
        return keep_last(df, [*self.keys, *self.order], version_cols)

    def with_attributes(self, df: DataFrame, attributes_df: DataFrame) -> DataFrame:
        (key,) = self.keys
        return join_lookup(df, attributes_df, key, salt_by=self.time)

    def runs(self, df: DataFrame, state_col: str) -> DataFrame:
        block_runs_df = _find_runs_per_group(
            self._with_block(df), [*self.keys, "_block"], self.time, state_col
        )
        is_block_start = F.col("_place") == 1
        boundary_window = Window.partitionBy(*self.keys, "_lane").orderBy("started_at")
        linked_runs_df = block_runs_df.withColumn(
            "_lane", _lane(is_block_start | F.col("ended_at").isNull())
        ).withColumns(
            {
                "_continues": is_block_start
                & F.col(state_col).eqNullSafe(F.lag(state_col).over(boundary_window)),
                "ended_at": F.coalesce(
                    "ended_at", F.lead("started_at").over(boundary_window)
                ),
            }
        )
        return (
            linked_runs_df.withColumn(
                "_run", run_number(~F.col("_continues"), boundary_window)
            )
            .groupBy(*self.keys, "_lane", "_run", state_col)
            .agg(
                F.min("started_at").alias("started_at"),
                F.max_by("ended_at", "started_at").alias("ended_at"),
                F.sum("rows").alias("rows"),
            )
            .drop("_lane", "_run")
        )

    def _with_neighbour(
        self, df: DataFrame, source_cols: dict[str, str], offset: int
    ) -> DataFrame:
        block_window = Window.partitionBy(*self.keys, "_block").orderBy(*self.order)
        within_block_df = self._with_block(df).withColumns(
            {
                name: F.lead(source, offset).over(block_window)
                for name, source in source_cols.items()
            }
            | {
                "_looks_out": F.lead("_block", offset).over(block_window).isNull(),
                "_looked_at": F.lead("_block", -offset).over(block_window).isNull(),
            }
        )
        boundary_window = Window.partitionBy(
            *self.keys, _lane(F.col("_looks_out") | F.col("_looked_at"))
        ).orderBy(*self.order)
        neighbour_cols = {
            name: F.when(
                F.col("_looks_out"), F.lead(source, offset).over(boundary_window)
            ).otherwise(F.col(name))
            for name, source in source_cols.items()
        }
        return within_block_df.withColumns(neighbour_cols).drop(
            "_block", "_looks_out", "_looked_at"
        )

    def _with_block(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "_block", floor_divide(epoch_micros(self.time), _BLOCK_MICROS)
        )


def apply_over_timelines(
    df: DataFrame,
    key: str,
    time_col: str,
    transform: Callable[[DataFrame, Timeline], DataFrame],
) -> DataFrame:
    """Apply a transform that processes each key independently, splitting only hot keys into time blocks."""
    timeline = Timeline([key], [time_col])
    blocked_timeline = BlockedTimeline([key], [time_col])
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return transform(df, timeline)
    if len(hot_keys) == MAX_HOT_KEYS:
        return transform(df, blocked_timeline)
    is_hot_key = F.col(key).isin(hot_keys) | F.col(key).isNull()
    return transform(df.filter(~is_hot_key), timeline).unionByName(
        transform(df.filter(is_hot_key), blocked_timeline)
    )


def run_number(is_run_start: Column, window: WindowSpec) -> Column:
    """Return the cumulative count of run starts over an ordered window, including the current row."""
    return F.count_if(is_run_start).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _lane(is_block_boundary: Column) -> Column:
    """Return a partition key: null for block boundary rows, which groups them together, and ``_block`` otherwise."""
    return F.when(~is_block_boundary, F.col("_block"))


def _find_runs_per_group(
    df: DataFrame, group_cols: Sequence[str], time_col: str, state_col: str
) -> DataFrame:
    """Return each group's runs, with the row number of each run's first row in ``_place``."""
    ordered_window = Window.partitionBy(*group_cols).orderBy(time_col)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts_df = df.withColumns(
        {
            "_place": F.row_number().over(ordered_window),
            "_size": F.count("*").over(unbounded_window),
            "_continues": F.col(state_col).eqNullSafe(
                F.lag(state_col).over(ordered_window)
            ),
        }
    ).filter(~F.col("_continues"))
    return run_starts_df.select(
        *group_cols,
        state_col,
        "_place",
        F.col(time_col).alias("started_at"),
        F.lead(time_col).over(ordered_window).alias("ended_at"),
        (
            F.coalesce(F.lead("_place").over(ordered_window), F.col("_size") + 1)
            - F.col("_place")
        ).alias("rows"),
    )
