"""Named queries that run data quality checks on the feeds and source tables in a data directory."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklens.functions.clock import format_timestamp_micros
from docklens.operators.assertions import (
    NotNull,
    find_failing_rows,
    find_duplicate_keys,
)
from docklens.plans.models import build_regional_report, build_station_dimension
from docklens.plans.queries import load_station_status_incremental
from docklens.plans.storage import INFO_TABLE, STATUS_TABLE, Storage
from docklens.quality import audits, feed_checks
from docklens.runtime import spread
from docklens.sources.datasets import read_info, read_info_history, read_status
from docklens.sources.documents import open_documents
from docklens.sources.feeds import FEEDS, INFO_FEED, STATUS_FEED, read_landing_feed
from docklens.sources.polls import Polls


def _read_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_dfs = (
        read_landing_feed(spark, data_dir, feed).withColumn("feed", F.lit(feed.name))
        for feed in FEEDS
    )
    return functools.reduce(DataFrame.unionByName, labelled_dfs)


def feed_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that are missing a key required by the models."""
    return feed_checks.find_missing_required_keys(
        spread(_read_both_feeds(spark, data_dir), "poll_id")
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when keys were added to or dropped from each system's feeds."""
    return feed_checks.detect_schema_drift(
        spread(_read_both_feeds(spark, data_dir), "poll_id")
    )


def feed_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, malformed, empty, late and duplicate deliveries per feed, system and day."""
    return feed_checks.summarize_poll_health(
        spread(_read_both_feeds(spark, data_dir), "poll_id")
    )


def dq_not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the required columns of both staging tables."""
    tables = (
        (INFO_TABLE, read_info(spark, data_dir), INFO_FEED),
        (STATUS_TABLE, read_status(spark, data_dir), STATUS_FEED),
    )
    failures = (
        find_failing_rows(df, [NotNull(key) for key in feed.required_keys]).select(
            F.lit(name).alias("table_name"), "column_name", "record_id", "station_id"
        )
        for name, df, feed in tables
    )
    return functools.reduce(DataFrame.unionByName, failures)


def dq_unique_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys in the source tables."""
    listings = read_info(spark, data_dir)

    def check_unique(
        check_name: str, df: DataFrame, key_column: str, time_column: str | None = None
    ) -> DataFrame:
        return find_duplicate_keys(
            df, [key_column, time_column] if time_column else [key_column]
        ).select(
            F.lit(check_name).alias("check_name"),
            F.col(key_column).alias("key_text"),
            (format_timestamp_micros(time_column) if time_column else F.lit("")).alias(
                "key_time"
            ),
            "occurrences",
        )

    failures = (
        check_unique("info_station", listings, "station_id"),
        check_unique("info_name", listings, "name"),
        check_unique(
            "status_station_poll",
            read_status(spark, data_dir),
            "station_id",
            "fetched_at",
        ),
        check_unique(
            "history_station_snapshot",
            read_info_history(spark, data_dir),
            "station_id",
            "snapshot_at",
        ),
    )
    return functools.reduce(DataFrame.unionByName, failures)


def dq_accepted_values_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service flag values other than 0, 1 or null."""
    bad_value = F.coalesce(
        *(
            F.when(F.col("column_name") == flag, F.col(flag))
            for flag in audits.SERVICE_FLAGS
        )
    )
    return find_failing_rows(
        read_status(spark, data_dir), audits.FLAG_ASSERTIONS
    ).select(
        "column_name",
        bad_value.alias("bad_value"),
        "record_id",
        "station_id",
        "fetched_at",
    )


def status_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split status rows into clean and quarantine tables and return the quarantined rows with their reasons."""
    storage = Storage.scratch(spark)
    clean = storage.poll_table("warehouse", "clean_station_status")
    quarantine = storage.table("warehouse", "quarantined_station_status")
    dimension = build_station_dimension(read_info(spark, data_dir))
    audits.quarantine_status(read_status(spark, data_dir), dimension, clean, quarantine)
    return quarantine.read().select(
        "record_id",
        "station_id",
        "fetched_at",
        "num_bikes_available",
        "num_docks_available",
        "capacity",
        "reason",
    )


def staging_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations and days where the replayed loads skipped late rows because of the high-water mark."""
    return audits.reconcile(
        read_status(spark, data_dir), load_station_status_incremental(spark, data_dir)
    )


def station_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare listed and reporting stations, including each station's share of hours covered."""
    return audits.coverage(read_info(spark, data_dir), read_status(spark, data_dir))


def station_id_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted IDs that differ from a listed station ID only by case or surrounding spaces."""
    return audits.find_id_aliases(
        read_info(spark, data_dir), read_status(spark, data_dir)
    )


def status_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric status column by day."""
    return audits.profile_columns(read_status(spark, data_dir))


def station_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings with a fresh, stale, future or unknown report time per station and day."""
    return audits.summarize_freshness(read_status(spark, data_dir))


def occupancy_formula_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-hours classified differently by the dock-based and bike-based occupancy rates."""
    return audits.compare_occupancy_formulas(build_regional_report(spark, data_dir))


def estimate_missing_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the dock count of stations that appear empty only because their capacity is unknown."""
    return audits.estimate_capacity(
        read_status(spark, data_dir),
        build_station_dimension(read_info(spark, data_dir)),
    )
