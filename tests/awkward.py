"""Generate a small synthetic dataset covering the edge cases allowed in the source tables.

Nulls, duplicate rows, duplicate keys, ties, boundary timestamps, co-located stations and malformed
documents are all far more frequent here than in real data.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from docklens.plans.replay import FIRST_LANDING_CUTOFF, STAGING_RUN_CUTOFFS
from tests.builders import (
    body,
    document,
    documents,
    make_df,
    make_info_df,
    listing,
    make_poll,
    status_rows,
)

_STATION_IDS = [
    "1",
    "01",
    "a",
    "A",
    "a ",
    "é",
    "None",
    "",
    "All",
    "1700274275382296778",
    *"bcdefgh",
]
_TEXTS = [None, "None", "none", "", " x", "All", 'say "hi", then: go', "7"]
_VALID_COORDINATES = [
    (46.0, -30.0),
    (46.003, -30.0),
    (46.0, -29.995),
    (-10.0, 179.999),
    (-10.0, -179.9985),
    (89.9999, 3.0),
]
_INVALID_COORDINATES = [(0.0, 0.0), (None, 7.0), (91.0, 0.0)]
_HISTORY_COLUMNS = """
    record_id bigint, station_id string, snapshot_at timestamp_ntz, name string, short_name string, region_id string,
    lat double, lon double, capacity bigint, rental_methods array<string>, rental_uris struct<app: string, web: string>,
    kiosk struct<staffed: boolean, hours: struct<opens: string, closes: string>>,
    station_services array<struct<service_type: string, description: string>>, rack_lengths array<double>
"""


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write all five source tables and return the output directory."""
    rng = random.Random(seed)
    tables = {
        "raw_station_info": make_info_df(
            *(
                _random_listing(rng, station_id)
                for station_id in _STATION_IDS[1:] + rng.sample(_STATION_IDS[1:], 4)
            )
        ),
        "raw_station_status": status_rows(
            *_with_duplicates(rng, [_random_poll(rng) for _ in range(4000)])
        ),
        "station_info_history": make_df(
            _HISTORY_COLUMNS,
            _with_duplicates(rng, [_random_snapshot(rng) for _ in range(120)]),
        ),
        "station_info_feed": documents(
            *_with_duplicates(
                rng, [_random_document(rng, n, _random_info_record) for n in range(40)]
            )
        ),
        "station_status_feed": documents(
            *_with_duplicates(
                rng,
                [_random_document(rng, n, _random_status_record) for n in range(90)],
            )
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _random_time_near(
    rng: random.Random, base_time: datetime, max_half_hours: int
) -> datetime:
    return base_time + timedelta(
        minutes=30 * rng.randint(-max_half_hours, max_half_hours),
        microseconds=rng.choice([0, 0, 1, -1]),
    )


def _random_listing(rng: random.Random, station_id: str) -> dict:
    text_fields = {
        name: rng.choice(_TEXTS)
        for name in ("name", "short_name", "region_id", "station_type")
    }
    return listing(
        station_id,
        rng.choice([None, 0, -1, *[10, 11] * 6]),
        *rng.choice(_VALID_COORDINATES * 3 + _INVALID_COORDINATES),
        **text_fields,
    )


def _random_poll(rng: random.Random) -> dict:
    fetched_at = _random_time_near(
        rng,
        rng.choice(STAGING_RUN_CUTOFFS[:2])
        - timedelta(days=rng.choice([0, 0, rng.randint(0, 12)])),
        20,
    )
    counts = [None, -1, 255, 0, 0, 0, 1, 5, 9, 10, 10, 11]
    vehicle_payloads = [
        None,
        "None",
        '[{"vehicle_type_id": "e", "count": 0}, {"vehicle_type_id": "e", "count": 3}, 4, null]',
        '[{"vehicle_type_id": 7, "count": 1}, {"vehicle_type_id": "7", "count": 0}, {"vehicle_type_id": "E"}]',
        '[{"count": "2", "vehicle_type_id": "E"}, {"count": 2.0, "vehicle_type_id": "E"}]',
        '{"vehicle_type_id": "e", "count": 9}',
        '[{"vehicle_type_id": "e", "count": 9}] trailing',
        '[{"vehicle_type_id": "e", "count": 9}, {"vehic',
    ]
    return make_poll(
        fetched_at,
        rng.choice(counts),
        rng.choice(counts),
        rng.choice(_STATION_IDS[:-1] + ["b"] * 8),
        num_bikes_disabled=rng.choice([None, -1, 0, 2]),
        last_reported=rng.choice(
            [None, 0, 1750062600, 1750062600 - 3600, 1750062600000]
        ),
        vehicle_types_available=rng.choice(vehicle_payloads),
        staged_at=fetched_at + timedelta(hours=rng.choice([0, 0, 0, 0, 0.5, 3, 200])),
        **{
            flag: rng.choice([None, 0, 2, 1, 1, 1])
            for flag in ("is_installed", "is_renting", "is_returning")
        },
    )


def _random_snapshot(rng: random.Random) -> dict:
    return listing(
        rng.choice(_STATION_IDS[:10]),
        rng.choice([None, 10, 10, 10]),
        name=rng.choice([None, "None", *["x"] * 8]),
        snapshot_at=STAGING_RUN_CUTOFFS[0]
        + timedelta(minutes=rng.choice([-600, -30, 0, 1, 30, 3000, 9000])),
        kiosk=rng.choice([None, {}, {"hours": {"opens": "08:00"}}]),
        station_services=rng.choice([None, [], [None, {}]]),
    )


def _random_status_record(rng: random.Random) -> dict:
    non_integer_values = [None, "n/a", "3", 2.0, True, [1], {"a": 1}]
    integer_fields = ("num_bikes_available", "num_docks_available", "is_renting")
    return {
        **{
            name: rng.choice([*non_integer_values, *range(12)])
            for name in integer_fields
        },
        "vehicle_types_available": rng.choice(
            [None, "[]", {}, [], [{"z": "a, b: c", "a": 1}, None]]
        ),
        "is_charging": rng.choice([True, False, "true", 1]),
        "power": rng.choice(
            [
                None,
                5,
                {"source": 5, "battery_pct": 87},
                {"source": "sun", "battery_pct": "low"},
            ]
        ),
    }


def _random_info_record(rng: random.Random) -> dict:
    return {
        "name": rng.choice([*_TEXTS, 5, {"en": "x"}]),
        "lat": rng.choice([46, 46.5, "46.5", "NaN"]),
        "capacity": rng.choice([10, 10, 10, 10.0, "10", 0]),
        "rental_methods": rng.choice([["KEY", None], [], "KEY"]),
        "Name": {"deep": {"deeper": {"deepest": 1.5}}},
    }


def _random_document(rng: random.Random, poll_id: int, make_record) -> dict:
    station_ids = [
        *_STATION_IDS,
        1700274275382296778,
        9700274275382296778,
        None,
        1.5,
        True,
    ]
    records = [
        make_record(rng) | {"station_id": rng.choice(station_ids)}
        for _ in range(rng.randint(1, 6))
    ]
    valid_body = body(
        *(
            {key: value for key, value in record.items() if rng.random() < 0.9}
            for record in records
        ),
        None,
        3,
    )
    invalid_bodies = [
        None,
        "",
        "<html>",
        valid_body[:-9],
        valid_body + "}",
        body(),
        body({}),
        '{"data": {"stations": {}}}',
        f"[{valid_body}]",
    ]
    fetched_at = _random_time_near(rng, FIRST_LANDING_CUTOFF, 6)
    return document(
        poll_id * 37 % 101,
        fetched_at,
        rng.choice(
            [
                *invalid_bodies,
                *[valid_body] * 15,
                json.dumps(json.loads(valid_body), indent=2),
            ]
        ),
        system_id=rng.randint(1, 4),
        landed_at=fetched_at + timedelta(hours=rng.choice([0, 0, 0, 1, 1.5, 30])),
        http_status=rng.choice([None, 400, 399, *[200] * 12]),
    )
