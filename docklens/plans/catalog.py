"""Model descriptions and data quality assertions. Descriptions are stored with the tables."""

from __future__ import annotations

from dataclasses import dataclass

from docklens.functions.occupancy import (
    EMPTY,
    EMPTY_THRESHOLD,
    FULL,
    FULL_THRESHOLD,
    NORMAL,
    STATUSES,
)
from docklens.operators.assertions import AcceptedValues, Assertion, NotNull, Unique
from docklens.plans.models import HOUR_KEY


@dataclass(frozen=True)
class Model:
    """A mart table's name, description and assertions."""

    name: str
    description: str
    assertions: tuple[Assertion, ...]


_STATION_HOUR_ASSERTIONS = (
    NotNull(HOUR_KEY),
    Unique(HOUR_KEY),
    NotNull("station_id"),
    NotNull("hour_ts"),
)

DIMENSION = Model(
    "dim_station",
    "The current listing of every station.",
    (NotNull("station_id"), Unique("station_id")),
)
FACT = Model(
    "fct_station_status_hourly",
    "What each station had on offer in each hour in which it was polled.",
    _STATION_HOUR_ASSERTIONS,
)
REPORT = Model(
    "rpt_station_metrics",
    "Each station-hour with its listing, occupancy and health class; the dashboard reads this table.",
    (*_STATION_HOUR_ASSERTIONS, AcceptedValues("station_status", STATUSES)),
)
MODELS = (DIMENSION, FACT, REPORT)

_AVG_BIKES_DESCRIPTION = "Mean number of bikes to rent over the hour's polls."
_AVG_DOCKS_DESCRIPTION = "Mean number of free docks over the hour's polls."
_NAME_DESCRIPTION = "The station's name, usually a street corner."

COLUMN_DESCRIPTIONS = {
    "station_id": "Identifies the station; compared exactly, case and spaces included.",
    "name": _NAME_DESCRIPTION,
    "station_name": _NAME_DESCRIPTION,
    "short_name": "The station's public code.",
    "region_id": "The service district.",
    "lat": "Latitude in degrees.",
    "lon": "Longitude in degrees.",
    "capacity": "How many docks the station has.",
    "rental_methods": "Ways to pay, as a JSON list.",
    "station_type": "The kind of dock hardware.",
    "external_id": "The operator's own id for the station.",
    "eightd_has_key_dispenser": "Whether the station hands out keys.",
    "electric_bike_surcharge_waiver": "Whether the fee for electric bikes is waived here.",
    "hour_ts": "Start of the hour, UTC.",
    HOUR_KEY: "Row key: the MD5 of station and hour.",
    "avg_bikes_available": _AVG_BIKES_DESCRIPTION,
    "available_bikes": _AVG_BIKES_DESCRIPTION,
    "avg_docks_available": _AVG_DOCKS_DESCRIPTION,
    "available_docks": _AVG_DOCKS_DESCRIPTION,
    "last_reported_ts": "The latest report time that the station gave in the hour, as sent (epoch seconds).",
    "occupancy": "Docks that are not free: capacity less available_docks.",
    "occupancy_rate": "Occupancy in percent of capacity; 0 without a positive capacity.",
    "station_status": f"{EMPTY} up to a rate of {EMPTY_THRESHOLD}, {FULL} from {FULL_THRESHOLD}, otherwise {NORMAL}.",
    "point_color": "The map colour of station_status.",
}
