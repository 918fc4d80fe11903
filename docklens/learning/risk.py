"""Predict the risk of a station being critically empty or full a few hours ahead."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklens.functions.clock import epoch_hours, timestamp_ntz_literal
from docklens.functions.columns import clamp
from docklens.functions.occupancy import (
    EMPTY,
    FULL,
    NORMAL,
    STATUSES,
    classify_occupancy,
    has_measured_rate,
)
from docklens.learning.habits import (
    SEASONAL_FEATURES,
    fit_ridge_regression,
    add_seasonal_features,
)
from docklens.runtime import reliable_checkpoint, create_small_dataframe

_LOG = logging.getLogger(__name__)

_OUTCOMES = {EMPTY: "empty", NORMAL: "normal", FULL: "full"}

# Bin width for predicted occupancy rates, in percentage points. The first and last bins are open-ended.
_BIN_WIDTH = 4
_BINS = range(-5, 31)
# Prior weight: the examples a bin needs to outweigh the baseline class frequencies for its current status.
_PRIOR_EXAMPLES = 3


@dataclass(frozen=True)
class RiskForecast:
    """Holdout probabilities, with the Brier score of the model and of a baseline using only the current status."""

    predictions: DataFrame
    score: float | None
    baseline_score: float | None


def predict_status(
    report_df: DataFrame, train_before: datetime, horizon_hours: int = 3
) -> RiskForecast:
    """Train on outcomes known before ``train_before`` and predict class probabilities for holdout station-hours.

    A linear model with seasonal features predicts the occupancy rate. The probabilities are the smoothed
    class frequencies of training examples with the same predicted-rate bin and current status.
    """
    examples_df = reliable_checkpoint(
        add_seasonal_features(_build_examples(report_df, train_before, horizon_hours))
    )
    features = [F.lit(1.0), *map(F.col, ("start", *SEASONAL_FEATURES))]
    predicted_rate = fit_ridge_regression(
        examples_df.filter("trains"), features, F.col("outcome")
    )
    binned_df = examples_df.withColumns(
        {
            "station_status": classify_occupancy("start"),
            "later_status": classify_occupancy("outcome"),
            "band": clamp(F.floor(predicted_rate / _BIN_WIDTH), _BINS[0], _BINS[-1]),
        }
    )
    scored_df = binned_df.filter(
        F.col("hour_ts") >= timestamp_ntz_literal(train_before)
    ).join(
        F.broadcast(_compute_class_frequencies(binned_df.filter("trains"))),
        ["station_status", "band"],
    )
    scores = scored_df.agg(_brier_score("p"), _brier_score("baseline")).first()
    _LOG.info("Brier score %s, against %s for going by the current status", *scores)
    probability_cols = [f"p_{name}" for name in _OUTCOMES.values()]
    predictions_df = scored_df.select(
        "station_id", "hour_ts", "station_status", "later_status", *probability_cols
    )
    return RiskForecast(predictions_df, *scores)


def _build_examples(
    report_df: DataFrame, train_before: datetime, horizon_hours: int
) -> DataFrame:
    horizon_window = (
        Window.partitionBy("station_id")
        .orderBy(epoch_hours("hour_ts"))
        .rangeBetween(horizon_hours, horizon_hours)
    )
    return (
        report_df.filter(has_measured_rate())
        .select("station_id", "hour_ts", clamp("occupancy_rate", 0, 100).alias("start"))
        .withColumn("outcome", F.max("start").over(horizon_window))
        .filter(F.col("outcome").isNotNull())
        .withColumn(
            "trains",
            F.col("hour_ts")
            < timestamp_ntz_literal(train_before - timedelta(hours=horizon_hours)),
        )
    )


def _compute_class_frequencies(train_df: DataFrame) -> DataFrame:
    """Compute smoothed class frequencies per status and bin. The result has a fixed size of about 100 rows."""
    counts = {
        tuple(key): n
        for *key, n in train_df.groupBy("station_status", "band", "later_status")
        .count()
        .collect()
    }

    def smooth_frequencies(class_counts: list[int], prior: list[float]) -> list[float]:
        total = sum(class_counts) + _PRIOR_EXAMPLES
        return [
            (n + _PRIOR_EXAMPLES * prior_prob) / total
            for n, prior_prob in zip(class_counts, prior, strict=True)
        ]

    rows = []
    for status in STATUSES:
        counts_by_bin = {
            bin_id: [counts.get((status, bin_id, outcome), 0) for outcome in _OUTCOMES]
            for bin_id in _BINS
        }
        class_totals = [
            sum(column) for column in zip(*counts_by_bin.values(), strict=True)
        ]
        baseline = smooth_frequencies(
            class_totals, [float(outcome == status) for outcome in _OUTCOMES]
        )
        rows += [
            (status, bin_id, *smooth_frequencies(class_counts, baseline), *baseline)
            for bin_id, class_counts in counts_by_bin.items()
        ]
    probability_schema = ", ".join(
        f"{prefix}_{name} double"
        for prefix in ("p", "baseline")
        for name in _OUTCOMES.values()
    )
    return create_small_dataframe(
        train_df.sparkSession,
        rows,
        f"station_status string, band bigint, {probability_schema}",
    )


def _brier_score(prefix: str) -> Column:
    errors = [
        F.col(f"{prefix}_{name}") - (F.col("later_status") == status).cast("int")
        for status, name in _OUTCOMES.items()
    ]
    return F.avg(sum(error * error for error in errors))
