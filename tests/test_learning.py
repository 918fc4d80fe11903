"""Test the models' holdout accuracy and check for look-ahead leakage."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from docklens.functions.clock import timestamp_ntz_literal
from docklens.learning.clusters import cluster_profiles, build_weekday_profiles
from docklens.learning.demand import estimate_lost_trips
from docklens.learning.forecast import forecast_next_hour
from docklens.learning.queries import (
    TRAIN_BEFORE,
    lost_rental_estimate,
    station_usage_clusters,
)
from docklens.learning.risk import predict_status
from docklens.plans.models import build_regional_report, build_station_dimension
from docklens.sources.datasets import read_status
from docklens.statements import load_statement
from tests.builders import (
    at,
    make_df,
    make_info_df,
    listing,
    make_poll,
    make_station_report,
    status_rows,
    values,
)
from tests.compare import assert_same_table, run_sql

CHANGED_FROM = datetime(2025, 6, 18, 8)
CLASSES = {"p_empty": "Critical Empty", "p_normal": "Normal", "p_full": "Critical Full"}


def query_hour_pairs(statement_name, offset_hours, columns, data_dir):
    return run_sql(
        f"WITH s AS ({load_statement(statement_name)}) SELECT {columns} FROM s AS a JOIN s AS b "
        f"ON a.station_id = b.station_id AND b.hour_ts = a.hour_ts + INTERVAL {offset_hours} HOURS",
        data_dir,
    ).drop_null()


def test_forecast_beats_persistence_baseline_without_leakage(spark, data_dir):
    status_df = read_status(spark, data_dir)
    forecast = forecast_next_hour(status_df, TRAIN_BEFORE)
    pdf = forecast.predictions.toPandas()
    mae, baseline_mae = (
        pdf[["predicted_bikes", "previous_bikes"]]
        .sub(pdf.actual_bikes, axis=0)
        .abs()
        .mean()
    )
    assert (forecast.error, forecast.baseline_error) == pytest.approx(
        (mae, baseline_mae)
    )
    assert mae < 0.9 * baseline_mae
    assert pdf.predicted_bikes.between(0, 1000).all()

    columns = "b.station_id, b.hour_ts, b.avg_bikes_available AS actual_bikes, a.avg_bikes_available AS previous_bikes"
    examples = query_hour_pairs("fct_station_status_hourly", 1, columns, data_dir)
    holdout = examples.filter(pc.field("hour_ts") >= TRAIN_BEFORE)
    assert_same_table(forecast.predictions.drop("predicted_bikes"), holdout)

    bikes = F.when(
        F.col("fetched_at") < timestamp_ntz_literal(CHANGED_FROM), 1
    ).otherwise(3) * F.col("num_bikes_available")
    perturbed = forecast_next_hour(
        status_df.withColumn("num_bikes_available", bikes), TRAIN_BEFORE
    )
    up_to_cutoff = F.col("hour_ts") <= timestamp_ntz_literal(CHANGED_FROM)
    assert_same_table(
        *(
            run.predictions.where(up_to_cutoff).drop("actual_bikes")
            for run in (perturbed, forecast)
        )
    )


def test_risk_model_beats_frequency_baseline_without_leakage(spark, data_dir):
    report_df = build_regional_report(spark, data_dir)
    risk = predict_status(report_df, TRAIN_BEFORE)
    pdf = risk.predictions.toPandas()
    columns = "a.hour_ts, a.station_status AS now, b.station_status AS later"
    examples = query_hour_pairs("rated_hours", 3, columns, data_dir)
    examples = examples.to_pandas()
    train_pdf = examples[examples.hour_ts + timedelta(hours=3) < TRAIN_BEFORE]
    frequencies = pd.crosstab(train_pdf.now, train_pdf.later, normalize="index")[
        list(CLASSES.values())
    ]
    one_hot_labels = np.column_stack(
        [pdf.later_status == status for status in CLASSES.values()]
    )
    probabilities = pdf[list(CLASSES)].to_numpy()

    brier_score = ((probabilities - one_hot_labels) ** 2).sum(axis=1).mean()
    baseline_score = (
        ((frequencies.loc[pdf.station_status].to_numpy() - one_hot_labels) ** 2)
        .sum(axis=1)
        .mean()
    )
    assert len(pdf) == (examples.hour_ts >= TRAIN_BEFORE).sum()
    assert (risk.score, risk.baseline_score) == pytest.approx(
        (brier_score, baseline_score), rel=1e-3
    )
    assert brier_score < 0.85 * baseline_score
    assert (probabilities >= 0).all()
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)

    up_to_cutoff = F.col("hour_ts") <= timestamp_ntz_literal(CHANGED_FROM)
    rate = F.when(up_to_cutoff, F.col("occupancy_rate")).otherwise(50.0)
    perturbed = predict_status(
        report_df.withColumn("occupancy_rate", rate), TRAIN_BEFORE
    )
    assert_same_table(
        *(
            run.predictions.where(up_to_cutoff).drop("later_status")
            for run in (perturbed, risk)
        )
    )


def test_models_fall_back_to_persistence_without_training_data():
    polls = [make_poll(at(f"0{hour}:00"), bikes=hour - 1, docks=0) for hour in range(4)]
    assert values(
        forecast_next_hour(status_rows(*polls), at("00:00")).predictions,
        "predicted_bikes",
    ) == [0, 0, 1]
    assert values(
        predict_status(
            make_station_report([listing()], polls), at("00:00")
        ).predictions,
        *CLASSES,
    ) == [(0, 0, 1)]


def test_cluster_inertia_is_close_to_best_reference_kmeans_run(spark, data_dir):
    clusters = (
        station_usage_clusters(spark, data_dir)
        .toPandas()
        .set_index("station_id")
        .sort_index()
    )
    hourly_pdf = run_sql(load_statement("rated_hours"), data_dir).to_pandas()
    hourly_pdf = hourly_pdf[hourly_pdf.hour_ts.dt.weekday < 5]
    rates = hourly_pdf.occupancy_rate.clip(0, 100)
    profiles = (
        rates.groupby([hourly_pdf.station_id, hourly_pdf.hour_ts.dt.hour])
        .mean()
        .unstack()
        .dropna()
    )
    assert list(clusters.index) == list(profiles.index)
    points = profiles.to_numpy()
    labels = clusters.cluster_id.to_numpy()

    def get_centroid_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    def compute_kmeans_inertia(seed):
        initial_centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        distances = np.linalg.norm(points[:, None] - initial_centroids, axis=2)
        for _ in range(30):
            distances = get_centroid_distances(distances.argmin(axis=1))
        return (distances.min(axis=1) ** 2).sum()

    assert set(labels) == {0, 1, 2, 3}
    np.testing.assert_allclose(clusters.profile_mean, points.mean(axis=1))
    np.testing.assert_allclose(
        clusters.centre_distance,
        get_centroid_distances(labels)[np.arange(len(points)), labels],
    )
    assert (get_centroid_distances(labels).argmin(axis=1) != labels).mean() <= 0.01
    assert (clusters.centre_distance**2).sum() <= 1.2 * min(
        map(compute_kmeans_inertia, range(100))
    )


def test_fewer_distinct_profiles_than_clusters():
    profiles = make_df(
        "station_id string, profile array<double>",
        [(str(n), [50.0 * (n % 2)] * 24) for n in range(6)],
    )
    assert values(
        cluster_profiles(profiles).select("cluster_id", "centre_distance").distinct()
    ) == [(0, 0), (1, 0)]
    assert (
        cluster_profiles(
            build_weekday_profiles(
                make_station_report([listing()], [make_poll(at("01:00"))])
            )
        ).count()
        == 0
    )


def test_lost_rentals_match_known_unmet_demand():
    """Simulate a station with random nightly restocking and demand of 4 rentals per hour from 06:00 to 16:00."""
    rng, polls, unmet_demand = random.Random(6), [], 0
    for day in range(28):
        bikes = rng.choice([16, 28, 50])
        for half_hour in range(8, 40):
            polls.append(
                make_poll(
                    at("00:00", day) + timedelta(minutes=30 * half_hour),
                    bikes,
                    60 - bikes,
                )
            )
            demand = 2 if 12 <= half_hour < 32 else 0
            unmet_demand += max(demand - bikes, 0)
            bikes = max(bikes - demand, 0)
    invalid_poll = make_poll(at("07:10"), bikes=255)
    closed_polls = [
        make_poll(at(f"0{hour}:00"), bikes=0, station="closed", is_installed=0)
        for hour in range(9)
    ]

    dimension_df = build_station_dimension(make_info_df(listing(capacity=60)))
    estimate = estimate_lost_trips(
        status_rows(*polls, invalid_poll, *closed_polls), dimension_df
    ).toPandas()
    assert set(estimate.station_id) == {"1"}
    assert estimate.lost_rentals.sum() == pytest.approx(unmet_demand, rel=0.1)
    assert estimate.lost_returns.sum() == 0


def test_station_with_only_truck_activity_has_no_lost_trips():
    def make_polls(station, counts):
        return [
            make_poll(at("00:00") + timedelta(hours=n), bikes, 30 - bikes, station)
            for n, bikes in enumerate(counts * 12)
        ]

    status_df = status_rows(
        *make_polls("trucks", [0, 0, 28, 28, 14]),
        *make_polls("riders", [0, 0, 4, 4, 2]),
    )
    estimate = estimate_lost_trips(
        status_df,
        build_station_dimension(
            make_info_df(listing("trucks", 30), listing("riders", 30))
        ),
    ).toPandas()
    totals = estimate.groupby("station_id")[
        ["observed_rentals", "lost_rentals", "empty_hours"]
    ].sum()
    assert totals.loc["trucks"].gt(0).tolist() == [False, False, True]
    assert totals.loc["riders"].gt(0).all()


def test_trips_are_lost_only_when_station_is_empty_or_full(spark, data_dir):
    daily_pdf = lost_rental_estimate(spark, data_dir).toPandas()
    assert not daily_pdf.isna().any().any()
    assert not daily_pdf.duplicated(["station_id", "trip_date"]).any()
    assert (daily_pdf.lost_rentals[daily_pdf.empty_hours == 0] == 0).all()
    assert (daily_pdf.lost_returns[daily_pdf.full_hours == 0] == 0).all()
    assert 0 < daily_pdf.lost_rentals.sum() < daily_pdf.observed_rentals.sum()
