"""Materialize the models, either as a full refresh or incrementally."""

from __future__ import annotations

import functools
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklens.functions.clock import timestamp_ntz_literal
from docklens.functions.occupancy import station_hour_key
from docklens.operators.shares import BUCKET_COLUMN, bucket_by_day, dealt_with_lookup
from docklens.operators.skew import broadcast_fraction, fits_broadcast, in_hash_sample
from docklens.plans.catalog import DIMENSION, FACT, MODELS, REPORT
from docklens.plans.models import (
    HOUR_KEY,
    LISTING_COLUMNS,
    build_hourly_fact,
    build_station_dimension,
    build_station_report,
)
from docklens.plans.storage import Storage
from docklens.runtime import run_concurrently
from docklens.sources.tables import DailyTable

INFO_VIEW = "source_station_info"
STATUS_VIEW = "source_station_status"

# Smaller differences between means are floating-point noise from summation order.
_MEAN_TOLERANCE = 1e-9

# Broadcasting a smaller fraction of the listing is not worth a second scan of the fact table.
_MIN_BROADCAST_FRACTION = 0.25


class ReprocessMode(StrEnum):
    """Which rows an incremental build processes, relative to the latest stored hour.

    ``AFTER_MARK`` processes rows strictly after the start of that hour. The fact table recomputes
    the hour without rows timestamped exactly on the hour, and the report never reprocesses an
    hour, even one built from partial data.

    ``WHOLE_HOUR`` recomputes the entire hour in both tables, so data that arrives in order gives
    the same result as a full refresh.
    """

    AFTER_MARK = "after_mark"
    WHOLE_HOUR = "whole_hour"

    def takes(self, time: str, high_water_mark: datetime) -> Column:
        """Return the incremental filter predicate on the ``time`` column."""
        return (
            F.col(time) >= timestamp_ntz_literal(high_water_mark)
            if self is ReprocessMode.WHOLE_HOUR
            else F.col(time) > timestamp_ntz_literal(high_water_mark)
        )


@dataclass(frozen=True)
class Sources:
    """The two source tables that the models read."""

    info: DataFrame
    status: DataFrame

    def expose_as_views(self) -> None:
        """Register both sources as temporary views for ad-hoc SQL in this session."""
        self.info.createOrReplaceTempView(INFO_VIEW)
        self.status.createOrReplaceTempView(STATUS_VIEW)


def build_marts(
    storage: Storage,
    sources: Sources,
    select: Collection[str] | None = None,
    *,
    full_refresh: bool = False,
    reprocess: ReprocessMode = ReprocessMode.AFTER_MARK,
) -> list[str]:
    """Build the selected models (default: all) and return their names in dependency order.

    The dimension and fact are independent and are built concurrently. The report is built
    afterwards from their stored tables, whether or not this call built them.
    """
    model_names = [model.name for model in MODELS]
    if unknown := set(select or ()) - set(model_names):
        raise ValueError(f"unknown models: {', '.join(sorted(unknown))}")
    selected = [name for name in model_names if select is None or name in select]

    sources.expose_as_views()
    upstream_steps = {
        DIMENSION.name: functools.partial(build_dimension, storage, sources.info),
        FACT.name: functools.partial(
            build_fact, storage, sources.status, full_refresh, reprocess
        ),
    }
    run_concurrently(
        storage.spark,
        *(step for name, step in upstream_steps.items() if name in selected),
    )
    if REPORT.name in selected:
        build_report(storage, full_refresh, reprocess)
    return selected


def build_dimension(storage: Storage, listings: DataFrame) -> None:
    """Rebuild and overwrite the station dimension."""
    storage.dimension.replace(build_station_dimension(listings))


def build_fact(
    storage: Storage,
    status: DataFrame,
    full_refresh: bool = False,
    reprocess: ReprocessMode = ReprocessMode.AFTER_MARK,
) -> None:
    """Aggregate and upsert status rows past the fact table's high-water mark, or build in full if it has none."""
    fact = storage.fact
    high_water_mark = None if full_refresh else fact.high_water_mark()
    if high_water_mark is None:
        fact.replace(build_hourly_fact(status, by_day=True))
    else:
        new_fact_rows = build_hourly_fact(
            status.filter(reprocess.takes("fetched_at", high_water_mark)), by_day=True
        )
        fact.upsert_from(high_water_mark, new_fact_rows, [HOUR_KEY])


def build_report(
    storage: Storage,
    full_refresh: bool = False,
    reprocess: ReprocessMode = ReprocessMode.AFTER_MARK,
) -> None:
    """Upsert report rows for fact hours past the report's high-water mark; earlier rows keep their original listing."""
    high_water_mark = None if full_refresh else storage.report.high_water_mark()
    if high_water_mark is None:
        storage.report.replace(report_rows(storage, storage.fact.read()))
    else:
        new_fact_rows = storage.fact.read_from(high_water_mark).filter(
            reprocess.takes("hour_ts", high_water_mark)
        )
        storage.report.upsert_from(
            high_water_mark, report_rows(storage, new_fact_rows), [HOUR_KEY]
        )


def build_report_from_sources(report: DailyTable, sources: Sources) -> None:
    """Overwrite a report directly from the sources, without materializing the dimension or fact table."""
    report.replace(
        prepare_report_rows(
            report,
            build_hourly_fact(sources.status, by_day=True),
            build_station_dimension(sources.info),
        )
    )


def report_rows(storage: Storage, fact: DataFrame) -> DataFrame:
    """Join stored fact rows to the stored dimension and return report rows ready to write.

    If the dimension exceeds the broadcast threshold, the stations that fit are still broadcast and
    only the fact rows of the remaining stations are shuffled.
    """
    listing = storage.dimension.read().select(*LISTING_COLUMNS)
    fraction = broadcast_fraction(listing)
    if fraction == 1:
        return build_station_report(fact, F.broadcast(listing))
    if fraction < _MIN_BROADCAST_FRACTION:
        return _build_report_with_shuffle(storage.report, fact, listing)
    is_broadcast = in_hash_sample("station_id", fraction)
    broadcast_joined = build_station_report(
        fact.filter(is_broadcast), F.broadcast(listing.filter(is_broadcast))
    )
    return broadcast_joined.unionByName(
        _build_report_with_shuffle(
            storage.report, fact.filter(~is_broadcast), listing.filter(~is_broadcast)
        )
    )


def prepare_report_rows(
    report: DailyTable, fact: DataFrame, dimension: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`build_station_report` to fact rows partitioned by day, ready to write to ``report``.

    No shuffle is needed if the dimension can be broadcast. Otherwise the fact rows are shuffled once
    and stay partitioned by day, which avoids shuffling the much wider report rows.
    """
    listing = dimension.select(*LISTING_COLUMNS)
    if fits_broadcast(listing):
        return build_station_report(fact, F.broadcast(listing), also)
    return _build_report_with_shuffle(report, fact, listing, also)


def _build_report_with_shuffle(
    report: DailyTable, fact: DataFrame, listing: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    bucketed_fact, listing = dealt_with_lookup(
        fact.drop(HOUR_KEY), listing, "station_id", report.time
    )
    return build_station_report(
        bucketed_fact.withColumn(HOUR_KEY, station_hour_key()),
        listing,
        also,
        within=[BUCKET_COLUMN],
    )


def refresh_fact(storage: Storage, status: DataFrame) -> DataFrame:
    """Rebuild the fact table from all status rows and return the station-hours that were added or changed."""

    def read_measures(prefix: str) -> DataFrame:
        return storage.fact.read().select(
            "station_id",
            "hour_ts",
            F.lit(True).alias(f"{prefix}_row"),
            F.col("avg_bikes_available").alias(f"{prefix}_bikes"),
            F.col("avg_docks_available").alias(f"{prefix}_docks"),
            F.col("last_reported_ts").alias(f"{prefix}_last_reported"),
        )

    def has_mean_changed(measure: str) -> Column:
        old = F.col(f"old_{measure}")
        new = F.col(f"new_{measure}")
        return (old.isNull() != new.isNull()) | (F.abs(new - old) > _MEAN_TOLERANCE)

    old_fact = Storage.scratch(storage.spark).table("marts", "fact_before_refresh")
    old_fact.replace(read_measures("old").filter(F.col("station_id").isNotNull()))
    build_fact(storage, status, full_refresh=True)
    combined = old_fact.read().unionByName(
        read_measures("new"), allowMissingColumns=True
    )
    keys = ["station_id", "hour_ts"]
    agg_exprs = [
        F.max(name).alias(name) for name in combined.columns if name not in keys
    ]
    is_added = F.col("old_row").isNull()
    last_reported_changed = ~F.col("old_last_reported").eqNullSafe(
        F.col("new_last_reported")
    )
    return (
        bucket_by_day(combined, *keys)
        .groupBy(BUCKET_COLUMN, *keys)
        .agg(*agg_exprs)
        .filter("new_row")
        .filter(
            is_added
            | has_mean_changed("bikes")
            | has_mean_changed("docks")
            | last_reported_changed
        )
        .select(
            "station_id",
            "hour_ts",
            F.when(is_added, "added").otherwise("changed").alias("change_type"),
            *(
                f"{prefix}_{measure}"
                for measure in ("bikes", "docks", "last_reported")
                for prefix in ("old", "new")
            ),
        )
    )
