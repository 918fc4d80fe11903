"""Status data audits: validation against the listing, warehouse reconciliation and internal consistency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklens.functions.clock import (
    SECONDS_PER_HOUR,
    to_calendar_date,
    epoch_seconds,
    epoch_hours,
)
from docklens.functions.columns import ColumnOrName, any_of, sum_or_zero
from docklens.functions.occupancy import (
    classify_occupancy,
    has_measured_rate,
    percent_of_capacity,
)
from docklens.operators.assertions import AcceptedValues
from docklens.operators.lookup import join_lookup
from docklens.operators.ranking import lower_medians
from docklens.operators.skew import broadcast_if_small
from docklens.plans.models import load_order_columns, readings
from docklens.runtime import reliable_checkpoint, run_concurrently
from docklens.sources.tables import DailyTable, Table

SERVICE_FLAGS = ("is_installed", "is_renting", "is_returning")
FLAG_ASSERTIONS = tuple(AcceptedValues(flag, (0, 1)) for flag in SERVICE_FLAGS)
NUMERIC_COLUMNS = (
    "num_bikes_available",
    "num_docks_available",
    "num_bikes_disabled",
    *SERVICE_FLAGS,
    "last_reported",
)

# A report older than the job's schedule interval is stale.
STALE_AFTER_SECONDS = SECONDS_PER_HOUR


def quarantine_status(
    status: DataFrame, dimension: DataFrame, clean: DailyTable, quarantine: Table
) -> tuple[int, int]:
    """Write each status row to either the clean or the quarantine table and return (clean, rejected) row counts.

    Rejected rows also include the station's ``capacity`` and the first failed check as ``reason``.
    """
    joined = join_lookup(
        status,
        _capacity_lookup(dimension),
        "station_id",
        "fetched_at",
        after_shuffle=clean.gathered,
    )
    validated = joined.select(
        *status.columns, "capacity", _rejection_reason().alias("reason")
    )
    is_valid = F.col("reason").isNull()
    clean_result, quarantine_result = run_concurrently(
        status.sparkSession,
        lambda: clean.replace(validated.filter(is_valid).select(*status.columns)),
        lambda: quarantine.replace(validated.filter(~is_valid)),
    )
    return clean_result.rows, quarantine_result.rows


def _capacity_lookup(dimension: DataFrame) -> DataFrame:
    return dimension.select("station_id", "capacity", F.lit(True).alias("listed"))


def _rejection_reason() -> Column:
    bikes = F.col("num_bikes_available")
    docks = F.col("num_docks_available")
    capacity = F.col("capacity")
    return (
        F.when(F.col("listed").isNull(), "unlisted_station")
        .when(bikes.isNull() | docks.isNull(), "missing_count")
        .when((bikes < 0) | (docks < 0), "negative_count")
        .when((capacity > 0) & (bikes > capacity - docks), "over_capacity")
        .when(any_of(check.fails() for check in FLAG_ASSERTIONS), "bad_flag")
    )


def reconcile(staged: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return the stations and days with staged rows that are missing from the warehouse.

    The anti join shuffles only the keys. If few are missing, they are broadcast to avoid shuffling the staged rows.
    """
    join_keys = load_order_columns(staged)
    missing_keys = (
        staged.select(*join_keys)
        .join(warehouse.select(*join_keys), join_keys, "left_anti")
        .distinct()
    )
    is_missing = F.col("lost").isNotNull() | any_of(
        F.col(name).isNull() for name in join_keys
    )
    return (
        staged.join(
            broadcast_if_small(missing_keys).withColumn("lost", F.lit(True)),
            join_keys,
            "left",
        )
        .groupBy("station_id", to_calendar_date("fetched_at").alias("fetch_date"))
        .agg(
            F.count("*").alias("staged_rows"),
            F.count_if(~is_missing).alias("warehouse_rows"),
            F.count_if(is_missing).alias("missing_rows"),
            F.min(F.when(is_missing, F.col("fetched_at"))).alias("first_missing_at"),
            F.max(F.when(is_missing, F.col("fetched_at"))).alias("last_missing_at"),
        )
        .filter(F.col("missing_rows") > 0)
    )


def coverage(listings: DataFrame, status: DataFrame) -> DataFrame:
    """Classify each station as ``matched``, ``orphan`` (reporting but unlisted) or ``silent`` (listed but never reporting)."""
    station_hours = _summarize_activity(
        status, "station_id", epoch_hours("fetched_at").alias("hour")
    )
    # Grouping sets produce one row per station and one per hour in a single scan.
    totals = reliable_checkpoint(
        station_hours.groupingSets(
            [["station_id"], ["hour"]], "station_id", "hour"
        ).agg(
            F.sum("status_rows").alias("status_rows"),
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
            F.count("*").alias("hours_reported"),
            (F.grouping("hour") == 1).alias("is_station"),
        )
    )
    reporting_stations = totals.filter("is_station")
    listed_stations = listings.groupBy("station_id").agg(F.count("*").alias("listings"))
    total_hours = totals.select(F.count("hour")).scalar()
    category = (
        F.when(F.col("listings") == 0, "orphan")
        .when(F.col("status_rows") == 0, "silent")
        .otherwise("matched")
    )
    return (
        listed_stations.join(reporting_stations, "station_id", "full")
        .fillna(0, ["listings", "status_rows", "hours_reported"])
        .select(
            "station_id",
            category.alias("coverage"),
            "listings",
            "status_rows",
            "first_fetched_at",
            "last_fetched_at",
            "hours_reported",
            (F.col("hours_reported") / F.greatest(total_hours, F.lit(1))).alias(
                "hour_share"
            ),
        )
    )


def find_id_aliases(listings: DataFrame, status: DataFrame) -> DataFrame:
    """Find unlisted reporting IDs that differ from a listed ID only by case or surrounding spaces.

    The report matches IDs exactly, so each alias appears as a separate station that is always
    critically empty. If there are multiple ``listed_matches``, the smallest ID is returned.
    """
    normalized_id = F.lower(F.trim("station_id")).alias("folded_id")
    listed_ids = listings.select("station_id").distinct()
    id_lookup = listed_ids.groupBy(normalized_id).agg(
        F.min("station_id").alias("listed_station_id"),
        F.count("*").alias("listed_matches"),
    )
    return (
        _summarize_activity(status, "station_id")
        .join(listed_ids, "station_id", "left_anti")
        .select("*", normalized_id)
        .join(id_lookup, "folded_id")
        .select(
            "station_id",
            *id_lookup.columns[1:],
            "status_rows",
            "first_fetched_at",
            "last_fetched_at",
        )
    )


def _summarize_activity(status: DataFrame, *group_keys: ColumnOrName) -> DataFrame:
    return status.groupBy(*group_keys).agg(
        F.count("*").alias("status_rows"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def profile_columns(status: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts, min, max and median per day and numeric column."""
    group_keys = ["fetch_date", "column_name"]
    frequencies = reliable_checkpoint(
        status.withColumn("fetch_date", to_calendar_date("fetched_at"))
        .unpivot("fetch_date", list(NUMERIC_COLUMNS), "column_name", "value")
        .groupBy(*group_keys, "value")
        .agg(F.count("*").alias("rows"))
    )
    summary = frequencies.groupBy(*group_keys).agg(
        F.sum("rows").alias("row_count"),
        sum_or_zero(F.when(F.col("value").isNull(), F.col("rows"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    medians = lower_medians(
        frequencies.filter(F.col("value").isNotNull()), group_keys, "value", "rows"
    )
    return summary.join(
        medians.withColumnRenamed("value", "median_value"), group_keys, "left"
    )


def report_age_seconds() -> Column:
    """Return a station report's age in seconds at fetch time; negative if its timestamp is in the future."""
    return F.try_subtract(epoch_seconds("fetched_at"), F.col("last_reported"))


def summarize_freshness(status: DataFrame) -> DataFrame:
    """Count readings with a fresh, stale, future or unknown report time per station and day."""
    age = F.col("age")
    return (
        readings(status)
        .withColumn("age", report_age_seconds())
        .groupBy("station_id", to_calendar_date("fetched_at").alias("fetch_date"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(age.between(0, STALE_AFTER_SECONDS)).alias("fresh_readings"),
            F.count_if(age > STALE_AFTER_SECONDS).alias("stale_readings"),
            F.count_if(age < 0).alias("future_readings"),
            F.count_if(age.isNull()).alias("unknown_readings"),
            F.max(F.when(age >= 0, age)).alias("max_age_seconds"),
        )
    )


def compare_occupancy_formulas(report: DataFrame) -> DataFrame:
    """Return station-hours that would change class if occupancy used available bikes instead of unavailable docks.

    The two formulas differ when broken bikes or docks take up capacity.
    """
    return (
        report.filter(has_measured_rate() & F.col("available_bikes").isNotNull())
        .withColumn("bike_rate", percent_of_capacity("available_bikes"))
        .withColumn("bike_status", classify_occupancy("bike_rate"))
        .filter(F.col("bike_status") != F.col("station_status"))
        .select(
            "station_id",
            "hour_ts",
            "capacity",
            "occupancy_rate",
            "bike_rate",
            "station_status",
            "bike_status",
        )
    )


def estimate_capacity(status: DataFrame, dimension: DataFrame) -> DataFrame:
    """Estimate a reporting station's missing or invalid capacity as the mode of its total bikes and docks."""
    bikes = F.col("num_bikes_available")
    docks = F.col("num_docks_available")
    total = F.when(
        (bikes >= 0) & (docks >= 0),
        bikes + docks + F.greatest("num_bikes_disabled", F.lit(0)),
    )
    # Few stations qualify, so filter out the rest before deduplicating rows into readings.
    counts = status.select(
        "station_id", "fetched_at", *load_order_columns(status), total.alias("total")
    )
    joined = join_lookup(
        counts, _capacity_lookup(dimension), "station_id", salt_by="fetched_at"
    )
    reason = F.when(F.col("listed"), "no_capacity").otherwise("unlisted")
    return (
        readings(joined.filter(F.coalesce("capacity", F.lit(0)) <= 0))
        .groupBy("station_id", reason.alias("reason"), "total")
        .agg(F.count("total").alias("readings"))
        .groupBy("station_id", "reason")
        .agg(
            F.max(F.struct("readings", "total")).alias("best"),
            F.sum("readings").alias("complete_readings"),
        )
        .select(
            "station_id",
            "reason",
            F.col("best.total").alias("estimated_capacity"),
            F.col("best.readings").alias("supporting_readings"),
            "complete_readings",
        )
    )
