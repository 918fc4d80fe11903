"""Forecast each station's bike count one hour ahead."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docklens.functions.clock import (
    from_epoch_hours,
    epoch_hours,
    timestamp_ntz_literal,
)
from docklens.learning.habits import (
    SEASONAL_FEATURES,
    fit_ridge_regression,
    add_seasonal_features,
)
from docklens.runtime import reliable_checkpoint

_LOG = logging.getLogger(__name__)

# Half-life, in minutes, of the recency weights used to estimate each hour's closing count.
_RECENCY_MINUTES = 3
# Larger hourly changes are outliers caused by bad readings or rebalancing, not by seasonality.
MAX_TYPICAL_CHANGE = 40


@dataclass(frozen=True)
class Forecast:
    """Holdout predictions, with the mean absolute error of the model and of a previous-hour baseline."""

    predictions: DataFrame
    error: float | None
    baseline_error: float | None


def forecast_next_hour(
    status_df: DataFrame, train_before: datetime, max_change: float = MAX_TYPICAL_CHANGE
) -> Forecast:
    """Train on the hours before ``train_before`` and predict the mean bike count for each remaining hour.

    Each prediction adjusts the previous hour's mean using that hour's closing count and the station's
    seasonal features, with coefficients fitted across the network. Hours in which the count changes
    by more than ``max_change`` are excluded from training, but not from prediction.
    """
    examples_df = reliable_checkpoint(
        add_seasonal_features(_build_examples(status_df, train_before, max_change))
    )
    previous = F.col("previous_bikes")
    actual = F.col("outcome")
    features = [F.col("start") - previous, *map(F.col, SEASONAL_FEATURES)]
    predicted_change = fit_ridge_regression(
        examples_df.filter("trains"), features, actual - previous
    )

    predictions_df = examples_df.filter(
        F.col("hour_ts") >= timestamp_ntz_literal(train_before)
    ).select(
        "station_id",
        "hour_ts",
        actual.alias("actual_bikes"),
        previous,
        F.greatest(previous + predicted_change, F.lit(0.0)).alias("predicted_bikes"),
    )
    errors = predictions_df.agg(
        *(
            F.avg(F.abs(F.col(prediction_col) - F.col("actual_bikes")))
            for prediction_col in ("predicted_bikes", "previous_bikes")
        )
    ).first()
    _LOG.info(
        "mean absolute error %s, against %s for repeating the previous hour", *errors
    )
    return Forecast(predictions_df, *errors)


def _build_examples(
    status_df: DataFrame, train_before: datetime, max_change: float
) -> DataFrame:
    """Build an example per station-hour with data for the previous hour; ``start`` is that hour's closing count."""
    bikes = F.col("num_bikes_available")
    recency_weight = F.pow(2, F.floor(F.minute("fetched_at") / _RECENCY_MINUTES))
    station_window = Window.partitionBy("station_id").orderBy("hour")
    largest_change = F.greatest(
        *(F.abs(F.col(name) - F.col("previous_bikes")) for name in ("start", "outcome"))
    )
    return (
        status_df.filter(bikes.isNotNull())
        .groupBy("station_id", epoch_hours("fetched_at").alias("hour"))
        .agg(
            F.avg(bikes).alias("outcome"),
            (F.sum(recency_weight * bikes) / F.sum(recency_weight)).alias("closing"),
        )
        .select(
            "station_id",
            from_epoch_hours("hour").alias("hour_ts"),
            "outcome",
            F.lag("outcome").over(station_window).alias("previous_bikes"),
            F.lag("closing").over(station_window).alias("start"),
            (F.lag("hour").over(station_window) == F.col("hour") - 1).alias(
                "follows_directly"
            ),
        )
        .filter("follows_directly")
        .drop("follows_directly")
        .withColumn(
            "trains",
            (F.col("hour_ts") < timestamp_ntz_literal(train_before))
            & (largest_change <= max_change),
        )
    )
