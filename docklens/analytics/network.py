"""Network-wide and regional service-level metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklens.functions.clock import (
    HOURS_PER_DAY,
    to_calendar_date,
    epoch_hours,
    truncate_to_hour,
    hours,
)
from docklens.functions.json_values import parse_fields, parse_strict, variant_to_string
from docklens.functions.occupancy import EMPTY, FULL, has_status, has_measured_rate
from docklens.operators.ranking import top_per_group
from docklens.operators.shares import BUCKET_COLUMN, bucket_by_day
from docklens.operators.skew import broadcast_if_small
from docklens.plans.models import with_regions

ALL = "All"
_HOURS_PER_WEEK = 7 * HOURS_PER_DAY


def compute_health_trend(report: DataFrame) -> DataFrame:
    """Compute the hourly share of critical stations, its 24-hour rolling mean and its value one week earlier."""
    count_columns = ("stations", "empty_stations", "full_stations")
    hourly_counts = report.groupBy("hour_ts").agg(
        F.count("*").alias("stations"),
        F.count_if(has_status(EMPTY)).alias("empty_stations"),
        F.count_if(has_status(FULL)).alias("full_stations"),
    )
    # Explode each hour into the later hours whose lookback includes it, which avoids a global sort.
    lag_hours = F.col("age")
    critical_share = (F.col("empty_stations") + F.col("full_stations")) / F.col(
        "stations"
    )
    return (
        hourly_counts.withColumn(
            "age", F.explode(F.lit([*range(HOURS_PER_DAY), _HOURS_PER_WEEK]))
        )
        .groupBy((F.col("hour_ts") + hours(lag_hours)).alias("hour_ts"))
        .agg(
            *(
                F.max(F.when(lag_hours == 0, F.col(name))).alias(name)
                for name in count_columns
            ),
            F.max(F.when(lag_hours == 0, critical_share)).alias("critical_share"),
            F.avg(F.when(lag_hours < HOURS_PER_DAY, critical_share)).alias(
                "critical_share_24h"
            ),
            F.max(F.when(lag_hours == _HOURS_PER_WEEK, critical_share)).alias(
                "critical_share_week_ago"
            ),
        )
        .filter(F.col("stations").isNotNull())
    )


def region_day_rollup(report: DataFrame) -> DataFrame:
    """Aggregate service levels by region and day, by region, by day and overall; rolled-up columns are ``All``."""
    station_days = report.groupBy(
        "region_id", "station_id", to_calendar_date("hour_ts").alias("day")
    ).agg(
        F.count("*").alias("station_hours"),
        F.count_if(has_status(EMPTY)).alias("empty_hours"),
        F.count_if(has_status(FULL)).alias("full_hours"),
        F.sum("occupancy_rate").alias("rate_sum"),
        F.count("occupancy_rate").alias("rate_count"),
    )
    rollup_level = F.get(
        F.lit(["region_day", "region", "day", "total"]), F.grouping_id().cast("int")
    )
    hour_count_columns = ("station_hours", "empty_hours", "full_hours")
    return (
        station_days.cube("region_id", "day")
        .agg(
            rollup_level.alias("rollup_level"),
            F.count_distinct("station_id").alias("stations"),
            *(F.sum(name).alias(name) for name in hour_count_columns),
            F.try_divide(F.sum("rate_sum"), F.sum("rate_count")).alias(
                "mean_occupancy_rate"
            ),
        )
        .select(
            "rollup_level",
            F.coalesce("region_id", F.lit(ALL)).alias("region_id"),
            F.coalesce(F.col("day").cast("string"), F.lit(ALL)).alias("report_date"),
            "stations",
            *hour_count_columns,
            "mean_occupancy_rate",
        )
    )


def rank_critical_stations(report: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each region's ``top_n`` stations by critically empty hours and, separately, by critically full hours."""
    hours_by_status = [
        F.struct(
            F.lit(status).alias("station_status"),
            F.count_if(has_status(status)).alias("critical_hours"),
        )
        for status in (EMPTY, FULL)
    ]
    candidates = (
        report.filter(has_measured_rate())
        .groupBy("region_id", "station_id")
        .agg(
            F.count("*").alias("rated_hours"),
            F.array(*hours_by_status).alias("hours_by_status"),
        )
        .select("*", F.inline("hours_by_status"))
        .filter(F.col("critical_hours") > 0)
    )
    group_keys = ["region_id", "station_status"]
    return top_per_group(
        candidates,
        group_keys,
        [F.desc("critical_hours"), "station_id"],
        top_n,
        "rank_no",
    ).select(
        *group_keys,
        "rank_no",
        "station_id",
        "critical_hours",
        "rated_hours",
        (F.col("critical_hours") / F.col("rated_hours")).alias("critical_share"),
    )


def status_transitions(report: DataFrame) -> DataFrame:
    """Compute status transition counts and probabilities between consecutive hours, by hour of day."""
    window = Window.partitionBy("station_id").orderBy("hour")
    from_keys = ["hour_of_day", "from_status"]
    return (
        report.filter(has_measured_rate())
        .select(
            "station_id",
            epoch_hours("hour_ts").alias("hour"),
            F.col("station_status").alias("from_status"),
        )
        .withColumns(
            {
                "next_hour": F.lead("hour").over(window),
                "to_status": F.lead("from_status").over(window),
            }
        )
        .filter(F.col("next_hour") == F.col("hour") + 1)
        .withColumn("hour_of_day", F.pmod("hour", F.lit(HOURS_PER_DAY)))
        .groupBy(*from_keys, "to_status")
        .agg(F.count("*").alias("transitions"))
        .withColumn(
            "probability",
            F.col("transitions")
            / F.sum("transitions").over(Window.partitionBy(*from_keys)),
        )
    )


def aggregate_fleet_by_vehicle_type(
    status_df: DataFrame, station_dim: DataFrame
) -> DataFrame:
    """Aggregate reporting stations, available vehicles and stations with no vehicles by region, hour and vehicle type.

    A few distinct JSON strings repeat across millions of rows, so the rows are shuffled once and each task
    parses each distinct string once. The strings share a prefix, so a hash leads the key to speed up sorting.
    """
    json_column = "vehicle_types_available"
    hourly_rows = status_df.select(
        "station_id", truncate_to_hour("fetched_at").alias("hour_ts"), json_column
    )
    per_station = (
        bucket_by_day(hourly_rows, "station_id", "hour_ts")
        .groupBy(BUCKET_COLUMN, "station_id", "hour_ts", json_column)
        .agg(F.count("*").alias("polls"))
        .groupBy(F.hash(json_column), json_column, BUCKET_COLUMN)
        .agg(F.collect_list(F.struct("station_id", "hour_ts", "polls")).alias("uses"))
        .select(BUCKET_COLUMN, "uses", F.inline_outer(_parse_vehicle_counts()))
        .dropna()
        .select(BUCKET_COLUMN, "vehicle_type_id", "count", F.inline("uses"))
        .groupBy(BUCKET_COLUMN, "station_id", "hour_ts", "vehicle_type_id")
        .agg(
            (
                F.sum(F.col("count").cast("double") * F.col("polls")) / F.sum("polls")
            ).alias("vehicles")
        )
    )
    return (
        with_regions(
            per_station,
            broadcast_if_small(station_dim.select("station_id", "region_id")),
        )
        .groupBy("region_id", "hour_ts", "vehicle_type_id")
        .agg(
            F.count("*").alias("stations"),
            F.sum("vehicles").alias("vehicles"),
            F.count_if(F.col("vehicles") == 0).alias("stations_without"),
        )
    )


def _parse_vehicle_counts() -> Column:
    """Parse the JSON array of vehicle counts; non-string type IDs and non-integer counts become null."""
    raw_items = parse_strict("vehicle_types_available", "array<string>")
    items = F.transform(
        raw_items,
        lambda raw_item: parse_fields(
            raw_item, "vehicle_type_id variant, count bigint"
        ),
    )
    return F.transform(
        items,
        lambda item: item.withField(
            "vehicle_type_id", variant_to_string(item["vehicle_type_id"])
        ),
    )
