"""Analytics on each station's hourly time series.

Inputs have one row per station and hour, so the size of a station's window partition or group is
bounded by the time range, regardless of polling frequency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklens.functions.clock import (
    HOURS_PER_DAY,
    to_calendar_date,
    from_epoch_hours,
    epoch_hours,
)
from docklens.functions.columns import clamp
from docklens.functions.occupancy import (
    EMPTY,
    FULL,
    NORMAL,
    has_status,
    has_measured_rate,
)
from docklens.operators.sequences import run_number


def critical_episodes(report: DataFrame) -> DataFrame:
    """Find runs of consecutive hours with the same critical status and flag those followed by a normal hour."""
    window = Window.partitionBy("station_id").orderBy("hour")
    hour = F.col("hour")
    status = F.col("station_status")

    def status_at(offset: int) -> Column:
        return F.when(
            F.lead(hour, offset).over(window) == hour + offset,
            F.lead(status, offset).over(window),
        )

    return (
        report.filter(has_measured_rate())
        .select("station_id", epoch_hours("hour_ts").alias("hour"), status)
        .withColumns(
            {
                "starts": ~status_at(-1).eqNullSafe(status),
                "recovers": status_at(1).eqNullSafe(NORMAL),
            }
        )
        .filter(status != NORMAL)
        .withColumn("episode", run_number(F.col("starts"), window))
        .groupBy("station_id", "episode", status)
        .agg(
            from_epoch_hours(F.min(hour)).alias("first_hour"),
            from_epoch_hours(F.max(hour)).alias("last_hour"),
            F.count("*").alias("duration_hours"),
            F.some("recovers").alias("recovered"),
        )
        .select(
            "station_id",
            "first_hour",
            "last_hour",
            status,
            "duration_hours",
            "recovered",
        )
    )


def compute_weekly_profile(report: DataFrame) -> DataFrame:
    """Compute mean and median occupancy and empty/full shares by station, day of week and hour.

    Occupancy rates are clamped to 0..100, and Monday is day 1.
    """
    group_keys = ["station_id", "day_of_week", "hour_of_day"]
    rate_window = Window.partitionBy(*group_keys).orderBy("rate")
    group_size = F.count("*").over(
        rate_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        report.filter(has_measured_rate())
        .withColumns(
            {
                "day_of_week": F.weekday(to_calendar_date("hour_ts")) + 1,
                "hour_of_day": F.hour("hour_ts"),
                "rate": clamp("occupancy_rate", 0, 100),
            }
        )
        .withColumn(
            "in_middle",
            (2 * F.row_number().over(rate_window) - group_size).between(0, 2),
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("rated_hours"),
            F.avg("rate").alias("mean_occupancy_rate"),
            F.avg(F.when(F.col("in_middle"), F.col("rate"))).alias(
                "median_occupancy_rate"
            ),
            F.avg(has_status(EMPTY).cast("int")).alias("empty_share"),
            F.avg(has_status(FULL).cast("int")).alias("full_share"),
        )
    )


def compute_occupancy_trend(report: DataFrame, min_hours: int = 24) -> DataFrame:
    """Fit a least-squares trend to each station's occupancy rate; the slope is in percentage points per day."""
    rate = F.col("occupancy_rate")
    epoch_days = epoch_hours("hour_ts") / HOURS_PER_DAY
    has_variance = F.min(rate) < F.max(rate)
    return (
        report.filter(has_measured_rate())
        .select("station_id", rate, epoch_days.alias("day"))
        .groupBy("station_id")
        .agg(
            F.count("*").alias("rated_hours"),
            F.avg(rate).alias("mean_occupancy_rate"),
            F.when(has_variance, F.regr_slope(rate, "day"))
            .otherwise(0.0)
            .alias("slope_per_day"),
            F.when(has_variance, F.regr_r2(rate, "day")).alias("r_squared"),
        )
        .filter(F.col("rated_hours") >= min_hours)
    )


def detect_anomalies(
    hourly_fact: DataFrame, min_days: int = 10, threshold: float = 3.0
) -> DataFrame:
    """Return station-hours whose bike count has an absolute z-score above ``threshold``.

    The baseline is computed per station and hour of day. The sample standard deviation is floored
    at one bike so that a single rental at a low-variance station is not flagged.
    """
    bikes = F.col("avg_bikes_available")
    group_keys = ["station_id", "hour_of_day"]
    observed = hourly_fact.filter(bikes.isNotNull()).withColumn(
        "hour_of_day", F.hour("hour_ts")
    )
    baseline = (
        observed.groupBy(*group_keys)
        .agg(
            F.count("*").alias("days"),
            F.avg(bikes).alias("usual_bikes"),
            F.greatest(F.stddev_samp(bikes), F.lit(1.0)).alias("spread"),
        )
        .filter(F.col("days") >= min_days)
    )
    z_score = (bikes - F.col("usual_bikes")) / F.col("spread")
    return (
        observed.join(baseline, group_keys)
        .filter(F.abs(z_score) > threshold)
        .select(
            "station_id",
            "hour_ts",
            bikes,
            "usual_bikes",
            "spread",
            z_score.alias("z_score"),
        )
    )


def forward_fill_gaps(hourly_fact: DataFrame) -> DataFrame:
    """Forward-fill bike counts for every hour from a station's first to its last, with the age of each value."""
    window = Window.partitionBy("station_id").orderBy("hour")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hour = F.col("hour")
    bikes = F.col("avg_bikes_available")
    intervals = hourly_fact.withColumn("hour", epoch_hours("hour_ts")).select(
        "station_id",
        hour,
        F.coalesce(F.lead(hour).over(window) - 1, hour).alias("last_hour"),
        F.last(bikes, ignorenulls=True).over(cumulative_window).alias("filled_bikes"),
        F.max(F.when(bikes.isNotNull(), hour))
        .over(cumulative_window)
        .alias("known_hour"),
    )
    return intervals.withColumn(
        "hour", F.explode(F.sequence(hour, "last_hour"))
    ).select(
        "station_id",
        from_epoch_hours(hour).alias("hour_ts"),
        hour.eqNullSafe(F.col("known_hour")).alias("observed"),
        "filled_bikes",
        (hour - F.col("known_hour")).cast("bigint").alias("age_hours"),
    )
