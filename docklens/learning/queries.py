"""Named queries that fit models to the station data in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from docklens.learning.clusters import cluster_profiles, build_weekday_profiles
from docklens.learning.demand import estimate_lost_trips
from docklens.learning.forecast import forecast_next_hour
from docklens.learning.risk import predict_status
from docklens.plans.models import build_regional_report, build_station_dimension
from docklens.sources.datasets import read_info, read_status

# Default train/test cutoff: forecasts are trained on earlier hours and evaluated on the rest.
TRAIN_BEFORE = datetime(2025, 6, 16)


def forecast_next_hour_bikes(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return predicted and actual bike counts for each holdout station-hour."""
    return forecast_next_hour(read_status(spark, data_dir), train_before).predictions


def predict_critical_status(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict health status probabilities three hours ahead for each holdout station-hour."""
    return predict_status(
        build_regional_report(spark, data_dir), train_before
    ).predictions


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by weekday occupancy profile, e.g. daytime or overnight peaks."""
    return cluster_profiles(
        build_weekday_profiles(build_regional_report(spark, data_dir))
    )


def lost_rental_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily rentals and returns each station lost while it was empty or full."""
    return estimate_lost_trips(
        read_status(spark, data_dir),
        build_station_dimension(read_info(spark, data_dir)),
    )
