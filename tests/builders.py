"""Test data builders with defaults, so each test only specifies the values it needs."""

from __future__ import annotations

import itertools
import json
import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from docklens.plans.models import (
    build_hourly_fact,
    build_station_dimension,
    build_station_report,
)
from docklens.runtime import create_small_dataframe
from docklens.sources.datasets import INFO_SCHEMA, STATUS_SCHEMA
from docklens.sources.feeds import DOCUMENT_SCHEMA

_ids = itertools.count(1)


def at(time: str, day: int = 0) -> datetime:
    """Return the given time on 1 January 2025, offset by ``day`` days."""
    return datetime.fromisoformat(f"2025-01-01 {time}") + timedelta(days=day)


def make_df(ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    column_names = StructType.fromDDL(ddl).names
    tuples = [
        tuple(row.get(name) for name in column_names) if isinstance(row, dict) else row
        for row in rows
    ]
    return create_small_dataframe(SparkSession.active(), tuples, ddl)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted values for a single column."""
    tuples = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    tuples.sort(key=lambda row: [(value is not None, value) for value in row])
    return [value for (value,) in tuples] if len(columns) == 1 else tuples


def make_poll(
    fetched_at: datetime | None,
    bikes: int | None = 5,
    docks: int | None = 5,
    station="1",
    **columns,
) -> dict:
    """Build a status row with an auto-incrementing ``record_id``."""
    row = {
        "record_id": next(_ids),
        "station_id": station,
        "fetched_at": fetched_at,
        "staged_at": fetched_at,
    }
    return row | {"num_bikes_available": bikes, "num_docks_available": docks} | columns


def listing(
    station="1",
    capacity: int | None = 10,
    lat: float | None = 46.0,
    lon: float | None = 7.0,
    **columns,
) -> dict:
    """Build a station info row with an auto-incrementing ``record_id``."""
    return {
        "record_id": next(_ids),
        "station_id": station,
        "capacity": capacity,
        "lat": lat,
        "lon": lon,
    } | columns


def body(*records) -> str:
    """Build a JSON feed response body containing the given station records."""
    return json.dumps({"data": {"stations": records}, "ttl": 60})


def document(
    poll_id: int, fetched_at: datetime, response_body: str | None, **columns
) -> dict:
    """Build a landed response row. Defaults to HTTP 200 from system 1 with no landing delay."""
    row = {
        "poll_id": poll_id,
        "system_id": 1,
        "fetched_at": fetched_at,
        "landed_at": fetched_at,
    }
    return row | {"http_status": 200, "body": response_body} | columns


def status_rows(*rows: dict) -> DataFrame:
    return make_df(STATUS_SCHEMA, rows)


def make_info_df(*rows: dict) -> DataFrame:
    return make_df(INFO_SCHEMA, rows)


def documents(*rows: dict) -> DataFrame:
    return make_df(DOCUMENT_SCHEMA, rows)


def make_station_report(listings: list[dict], polls: list[dict]) -> DataFrame:
    """Build the station report from the given rows, including ``region_id``."""
    return build_station_report(
        build_hourly_fact(status_rows(*polls)),
        build_station_dimension(make_info_df(*listings)),
        ["region_id"],
    )
