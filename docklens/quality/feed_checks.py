"""Data quality checks on landed documents. Inputs are document rows with the feed name in an extra ``feed`` column.

Each check reduces a document to a few values map-side, so document bodies are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.functions.clock import to_calendar_date, hours
from docklens.functions.columns import sum_or_zero
from docklens.operators.sequences import BlockedTimeline
from docklens.sources.documents import (
    EMPTY_LIST,
    GOOD,
    HTTP_ERROR,
    MALFORMED,
    NO_RESPONSE,
    open_documents,
)
from docklens.sources.feeds import FEEDS, POLL_ORDER

LATE_AFTER_HOURS = 1

_VERDICT_COUNT_COLUMNS = {
    NO_RESPONSE: "no_response",
    HTTP_ERROR: "http_errors",
    MALFORMED: "malformed",
    EMPTY_LIST: "empty_lists",
    GOOD: "good_polls",
}
_POLL_COLUMNS = ("feed", "poll_id", "system_id", "fetched_at")


def summarize_poll_health(documents: DataFrame) -> DataFrame:
    """Count polls by verdict, duplicate deliveries, records received and late arrivals per feed, system and day."""
    polls = (
        open_documents(documents)
        .groupBy(
            *_POLL_COLUMNS,
            "landed_at",
            "verdict",
            F.array_size("records").alias("record_count"),
        )
        .agg(F.count("*").alias("deliveries"))
    )
    return polls.groupBy(
        "feed", "system_id", to_calendar_date("fetched_at").alias("fetch_date")
    ).agg(
        F.count("*").alias("polls"),
        F.sum(F.col("deliveries") - 1).alias("copies"),
        *(
            F.count_if(F.col("verdict") == verdict).alias(name)
            for verdict, name in _VERDICT_COUNT_COLUMNS.items()
        ),
        sum_or_zero("record_count").alias("record_count"),
        F.count_if(
            F.col("landed_at") > F.col("fetched_at") + hours(LATE_AFTER_HOURS)
        ).alias("late_polls"),
    )


def find_missing_required_keys(documents: DataFrame) -> DataFrame:
    """Find required keys missing from every record of a valid document. A key with a null value counts as present."""
    required_keys = F.coalesce(
        *(
            F.when(F.col("feed") == feed.name, F.lit(list(feed.required_keys)))
            for feed in FEEDS
        )
    )
    return _keys_per_poll(documents).select(
        "feed",
        "poll_id",
        F.explode(F.array_except(required_keys, "keys")).alias("missing_column"),
        "system_id",
        "fetched_at",
        "record_count",
    )


def detect_schema_drift(documents: DataFrame) -> DataFrame:
    """Find top-level keys added or dropped between consecutive valid documents of each feed and system."""
    polls = BlockedTimeline(["feed", "system_id"], POLL_ORDER).with_previous(
        _keys_per_poll(documents), "poll_id", "keys"
    )
    changed_keys = F.concat(
        F.array_except("keys", "previous_keys"), F.array_except("previous_keys", "keys")
    )
    return polls.withColumn("key_name", F.explode(changed_keys)).select(
        "feed",
        "poll_id",
        "key_name",
        F.when(F.array_contains("keys", F.col("key_name")), "added")
        .otherwise("dropped")
        .alias("change_type"),
        "system_id",
        "fetched_at",
        "previous_poll_id",
    )


def _keys_per_poll(documents: DataFrame) -> DataFrame:
    """Return one row per valid poll, with its ``record_count`` and the distinct top-level ``keys`` of its records."""
    keys = F.array_distinct(
        F.flatten(F.array_compact(F.transform("records", F.json_object_keys)))
    )
    return (
        open_documents(documents)
        .select(
            *_POLL_COLUMNS,
            keys.alias("keys"),
            F.array_size("records").cast("bigint").alias("record_count"),
        )
        .groupBy(*_POLL_COLUMNS)
        .agg(
            F.first("keys").alias("keys"), F.first("record_count").alias("record_count")
        )
        .filter(F.col("record_count") > 0)
    )
