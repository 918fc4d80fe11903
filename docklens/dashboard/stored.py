"""Build all dashboard panels from the stored report, without reading its upstream tables."""

from __future__ import annotations

import functools
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklens.dashboard.panels import (
    BoundingBox,
    station_table_sort_order,
    map_sort_order,
    select_from_report,
    filter_by_status,
)
from docklens.functions.columns import sum_or_zero
from docklens.functions.geo import is_located
from docklens.operators.ranking import with_row_numbers
from docklens.sources.tables import DailyTable

_STATION_DETAIL_COLUMNS = (
    "station_name",
    "capacity",
    "occupancy",
    "occupancy_rate",
    "lat",
    "lon",
    "point_color",
)


def dashboard_panels(
    report: DailyTable,
    hour: datetime | None = None,
    status: str | None = None,
    box: BoundingBox | None = None,
    limit: int | None = None,
) -> dict[str, DataFrame]:
    """Return the five panels keyed by name. Each row has an ``item`` with its ``stations`` and ``bikes`` counts.

    - ``hours``: every selectable hour. This is the only panel that reads more than one partition.
    - ``status``: counts by station status for the selected hour, which defaults to the latest.
    - ``totals``: totals for the stations in that hour, filtered by ``status`` if given.
    - ``table``: one row per selected station, ranked by ascending occupancy rate.
    - ``map``: selected stations with valid coordinates, ranked by descending capacity; optionally
      filtered to ``box`` and capped at ``limit`` rows.
    """
    hour_df = select_from_report(report, hour)
    selection = filter_by_status(hour_df, status)
    stations = selection.select(
        "station_id", "available_bikes", *_STATION_DETAIL_COLUMNS
    )
    points = stations.filter(
        is_located() if box is None else is_located() & box.holds()
    )
    if limit is None:
        points = with_row_numbers(points, [], map_sort_order(), "row_no")
    else:
        row_no = F.row_number().over(Window.orderBy(*map_sort_order())).cast("bigint")
        points = (
            points.orderBy(*map_sort_order()).limit(limit).withColumn("row_no", row_no)
        )

    station_count = F.count("*").alias("stations")
    total_bikes = F.sum("available_bikes").alias("bikes")
    hourly_totals = report.read().groupBy("hour_ts").agg(station_count, total_bikes)
    return {
        "hours": hourly_totals.select(
            F.col("hour_ts").cast("string").alias("item"), "stations", "bikes"
        ),
        "status": hour_df.groupBy(F.col("station_status").alias("item")).agg(
            station_count, total_bikes
        ),
        "totals": selection.agg(
            F.lit("All").alias("item"),
            station_count,
            sum_or_zero("available_bikes").alias("bikes"),
        ),
        "table": with_row_numbers(
            stations, [], station_table_sort_order(), "row_no"
        ).select(*_station_item_columns()),
        "map": points.select(*_station_item_columns()),
    }


def union_panels(panels: dict[str, DataFrame]) -> DataFrame:
    """Union all panels, adding a ``panel`` column with each row's panel name."""
    labelled_dfs = (
        df.select(F.lit(name).alias("panel"), "*") for name, df in panels.items()
    )
    return functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )


def _station_item_columns() -> list[Column | str]:
    station_count = F.lit(1).cast("bigint").alias("stations")
    return [
        F.col("station_id").alias("item"),
        station_count,
        F.col("available_bikes").alias("bikes"),
        "row_no",
        *_STATION_DETAIL_COLUMNS,
    ]
