"""First-in, first-out (FIFO) allocation of amounts without a per-group cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docklens.functions.columns import floor_divide
from docklens.operators.ranking import with_running_sums
from docklens.operators.skew import find_hot_keys
from docklens.session import ROWS_PER_TASK


def allocate_fifo(
    left: DataFrame, right: DataFrame, group_col: str, amount_col: str
) -> DataFrame:
    """Match left and right amounts in FIFO order per group and return the amount allocated to each row pair.

    Rows are ordered by their remaining columns, whose names must differ between the sides. Units
    beyond the smaller side's total stay unallocated. A group yields fewer pairs than it has rows. If any
    group is too large for one task, the running totals are split into buckets that are matched independently.
    """
    is_skewed = bool(
        find_hot_keys(left.select(group_col).union(right.select(group_col)), group_col)
    )
    bucket_size = ROWS_PER_TASK.of(left.sparkSession)
    last_unit = F.col("last_unit")

    def compute_running_totals(df: DataFrame, side: str) -> DataFrame:
        order_cols = [
            name for name in df.columns if name not in (group_col, amount_col)
        ]
        df = df.filter(F.col(amount_col) > 0).select(
            group_col, amount_col, F.struct(*order_cols).alias(side)
        )
        if not is_skewed:
            window = (
                Window.partitionBy(group_col)
                .orderBy(side)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            return df.select(
                group_col, F.sum(amount_col).over(window).alias("last_unit"), side
            )
        buckets = F.sequence(
            *(
                floor_divide(last_unit - offset, bucket_size)
                for offset in (F.col(amount_col), 1)
            )
        )
        bucketed = with_running_sums(
            df, [group_col], [side], amount_col, "last_unit"
        ).withColumn("stretch", F.explode(buckets))
        end = F.least(last_unit, (F.col("stretch") + 1) * bucket_size)
        return bucketed.select(group_col, "stretch", end.alias("last_unit"), side)

    desc_window = Window.partitionBy(group_col, *["stretch"] * is_skewed).orderBy(
        last_unit.desc()
    )
    bucket_start = F.col("stretch") * bucket_size if is_skewed else F.lit(0)
    pairs = (
        compute_running_totals(left, "left")
        .unionByName(compute_running_totals(right, "right"), allowMissingColumns=True)
        .select(
            group_col,
            *(
                F.last(side, ignorenulls=True).over(desc_window).alias(side)
                for side in ("left", "right")
            ),
            (
                last_unit
                - F.coalesce(F.lead(last_unit).over(desc_window), bucket_start)
            ).alias(amount_col),
        )
        .filter(
            (F.col(amount_col) > 0)
            & F.col("left").isNotNull()
            & F.col("right").isNotNull()
        )
    )
    if is_skewed:
        pairs = pairs.groupBy(group_col, "left", "right").agg(
            F.sum(amount_col).alias(amount_col)
        )
    return pairs.select("left.*", "right.*", amount_col)
