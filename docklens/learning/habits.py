"""Per-station seasonal features and ridge regression shared by the forecasting models.

An *example* is a row for one station at ``hour_ts``, with a known ``start`` value, the target
``outcome``, and a ``trains`` flag indicating whether it belongs to the training set.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklens.functions.clock import is_weekend

SEASONAL_FEATURES = ("usual_change", "gap_to_usual")

_RIDGE_PENALTY = 1.0
# Round weights for reproducibility: further digits depend on task completion order.
_WEIGHT_DECIMALS = 6


def add_seasonal_features(examples_df: DataFrame) -> DataFrame:
    """Add features computed from training examples with the same station, day type and hour of day.

    ``usual_change`` is their mean change, and ``gap_to_usual`` is their mean ``start`` minus the current
    row's. Both shrink towards 0 for small samples and are 0 for unseen stations.
    Training examples use leave-one-out means to prevent target leakage.
    """
    slot_window = (
        Window.partitionBy("station_id", is_weekend("hour_ts"), F.hour("hour_ts"))
        .orderBy("hour_ts")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )

    def leave_one_out_sum(value: Column) -> Column:
        train_value = F.when(F.col("trains"), value).otherwise(0)
        return F.sum(train_value).over(slot_window) - train_value

    start = F.col("start")
    sample_count = leave_one_out_sum(F.lit(1))
    return examples_df.withColumns(
        {
            "usual_change": leave_one_out_sum(F.col("outcome") - start)
            / (sample_count + 1),
            "gap_to_usual": (leave_one_out_sum(start) - sample_count * start)
            / (sample_count + 1),
        }
    )


def fit_ridge_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a ridge regression and return its prediction expression. Builds the normal equations in one aggregation."""
    cross_products = [
        F.sum(left * right) for left in features for right in (*features, label)
    ]
    sums = np.array(
        [value or 0.0 for value in train_df.agg(*cross_products).first()]
    ).reshape(len(features), -1)
    weights = np.linalg.solve(
        sums[:, :-1] + _RIDGE_PENALTY * np.eye(len(features)), sums[:, -1]
    ).round(_WEIGHT_DECIMALS)
    return sum(
        feature * weight
        for feature, weight in zip(features, weights.tolist(), strict=True)
    )
