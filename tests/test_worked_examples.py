"""Edge-case tests for named queries, using small synthetic datasets and hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docklens.queries import named_queries
from docklens.sources.datasets import INFO_SCHEMA, STATUS_SCHEMA
from docklens.sources.feeds import DOCUMENT_SCHEMA
from tests.builders import at, body, document, listing, make_poll, values

EMPTY = "Critical Empty"
NORMAL = "Normal"
FULL = "Critical Full"
# Available docks that put a 10-dock station exactly at each critical threshold, or between them.
DOCKS_BY_STATE = {"e": 9, "n": 5, "f": 1, "?": None}
NEW_YEAR = date(2025, 1, 1)

TABLES = {
    "status": ("raw_station_status", STATUS_SCHEMA),
    "info": ("raw_station_info", INFO_SCHEMA),
    "history": ("station_info_history", f"{INFO_SCHEMA}, snapshot_at timestamp_ntz"),
    "status_feed": ("station_status_feed", DOCUMENT_SCHEMA),
    "info_feed": ("station_info_feed", DOCUMENT_SCHEMA),
}


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes input tables and returns a function to run a query and collect its sorted rows."""

    def write_tables(**rows_by_table):
        for key, (name, ddl) in TABLES.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            pq.write_table(
                pa.Table.from_pylist(rows_by_table.get(key, []), schema),
                tmp_path / f"{name}.parquet",
            )
        return lambda query, *columns: values(
            named_queries()[query](spark, str(tmp_path)), *columns
        )

    return write_tables


def hour(offset):
    return at("00:00") + timedelta(hours=offset)


def make_hourly_polls(states, station="1"):
    """Build one hourly poll per state code (see DOCKS_BY_STATE); a space skips that hour."""
    return [
        make_poll(hour(offset), 3, DOCKS_BY_STATE[state], station)
        for offset, state in enumerate(states)
        if state != " "
    ]


def test_episodes_end_at_gaps_and_recover_only_if_next_hour_is_normal(given):
    run = given(info=[listing()], status=make_hourly_polls("eenef f?fe"))
    assert run(
        "critical_episodes",
        "first_hour",
        "station_status",
        "duration_hours",
        "recovered",
    ) == [
        (hour(0), EMPTY, 2, True),
        *[
            (hour(n), state, 1, False)
            for n, state in [(3, EMPTY), (4, FULL), (6, FULL), (8, FULL), (9, EMPTY)]
        ],
    ]


def test_transitions_span_exactly_one_hour(given):
    states = {"a": "ee", "b": "en", "c": "en", "d": "e f"}
    run = given(
        info=[*map(listing, states)],
        status=[
            row
            for station in states
            for row in make_hourly_polls(states[station], station)
        ],
    )
    assert run("status_transitions") == [
        (0, EMPTY, EMPTY, 1, 1 / 3),
        (0, EMPTY, NORMAL, 2, 2 / 3),
    ]


def test_chronic_stations_returns_top_five_with_ties_broken_by_id(given):
    status = [
        row for station in "abcdeF" for row in make_hourly_polls("en", station)
    ] + make_hourly_polls("ee?n", "z")
    run = given(info=[*map(listing, "abcdeFz")], status=status)
    assert run(
        "chronic_critical_stations", "rank_no", "station_id", "critical_share"
    ) == [
        (1, "z", 2 / 3),
        *[(rank, station, 0.5) for rank, station in enumerate("Fabc", start=2)],
    ]


def test_health_trend_uses_24_hour_range_window_and_168_hour_lag(given):
    run = given(
        info=[listing()],
        status=make_hourly_polls("e" + " " * 22 + "nn" + " " * 143 + "nf"),
    )
    assert run(
        "network_health_trend",
        "hour_ts",
        "critical_share_24h",
        "critical_share_week_ago",
    ) == [
        (hour(0), 1, None),
        (hour(23), 0.5, None),
        (hour(24), 0, None),
        (hour(168), 0, 1),
        (hour(169), 0.5, None),
    ]


def test_rollup_counts_distinct_stations_at_every_level(given):
    run = given(
        info=[listing(region_id="All")], status=make_hourly_polls("e" + " " * 23 + "f?")
    )
    assert run("region_day_rollup") == [
        ("day", "All", "2025-01-01", 1, 1, 1, 0, 10),
        ("day", "All", "2025-01-02", 1, 2, 0, 1, 90),
        ("region", "All", "All", 1, 3, 1, 1, 50),
        ("region_day", "All", "2025-01-01", 1, 1, 1, 0, 10),
        ("region_day", "All", "2025-01-02", 1, 2, 0, 1, 90),
        ("total", "All", "All", 1, 3, 1, 1, 50),
    ]


def test_weekly_profile_clamps_rates_and_interpolates_median(given):
    run = given(
        info=[listing()],
        status=[
            make_poll(at("07:00", 7 * week), docks=n)
            for week, n in enumerate([15, 8, 6, -5])
        ],
    )
    assert run("station_weekly_profile") == [("1", 3, 7, 4, 40, 30, 0.25, 0.25)]


def test_trend_requires_24_hours_and_fit_is_null_for_constant_occupancy(given):
    rising_polls = [
        make_poll(hour(offset), docks=100 - offset, station="up")
        for offset in range(24)
    ]
    status = (
        rising_polls
        + make_hourly_polls("n" * 24, "flat")
        + make_hourly_polls("n" * 23, "short")
    )
    run = given(
        info=[listing("up", 100), listing("flat"), listing("short")], status=status
    )
    assert run("station_occupancy_trend") == [
        ("flat", 24, 50, 0, None),
        pytest.approx(("up", 24, 11.5, 24, 1)),
    ]


def test_anomaly_requires_three_sigma_and_stddev_of_at_least_one_bike(given):
    def make_daily_polls(station, outlier):
        return [
            make_poll(at("07:00", day), outlier if day == 0 else 0, station=station)
            for day in range(16)
        ]

    assert given(status=make_daily_polls("a", 16) + make_daily_polls("b", 3))(
        "availability_anomalies", "station_id", "spread", "z_score"
    ) == [pytest.approx(("a", 4, 3.75))]


def test_gaps_are_only_forward_filled_per_station(given):
    run = given(
        status=[
            make_poll(hour(0), None),
            make_poll(hour(1), 4),
            make_poll(hour(3), None),
            make_poll(hour(2), 9, station="2"),
        ]
    )
    assert run("hourly_gap_fill") == [
        ("1", hour(0), False, None, None),
        ("1", hour(1), True, 4, 0),
        ("1", hour(2), False, 4, 1),
        ("1", hour(3), False, 4, 2),
        ("2", hour(2), True, 9, 0),
    ]


def test_time_weighting_extends_to_next_valid_reading_capped_at_two_hours(given):
    restaged_polls = [make_poll(at("00:30"), 7, 7), make_poll(at("00:30"), 0, 8)]
    assert given(
        status=[
            *restaged_polls,
            make_poll(at("01:00"), -1),
            make_poll(at("01:15"), 8, 0),
        ]
    )("time_weighted_availability") == [
        ("1", hour(0), 1800, 0, 8, 1800, 0),
        ("1", hour(1), 3600, 6, 2, 900, 2700),
        ("1", hour(2), 3600, 8, 0, 0, 3600),
        ("1", hour(3), 900, 8, 0, 0, 900),
    ]


def test_flows_use_later_poll_date_and_exclude_gaps_over_two_hours(given):
    readings = [
        (at("23:00"), 5),
        (at("01:00", 1), 2),
        (at("01:30", 1), None),
        (at("02:00", 1), 3),
        (at("04:00:01", 1), 9),
    ]
    run = given(status=[make_poll(*reading) for reading in readings])
    assert run("station_daily_flows") == [("1", date(2025, 1, 2), 2, 1, 3, -2, 3)]


def test_target_levels_exclude_rebalancing_and_break_ties_towards_half_capacity(given):
    def make_polls_for_day(station, day, bike_counts):
        return [
            make_poll(at(f"{n:02}:00", day), bikes, station=station, is_installed=1)
            for n, bikes in enumerate(bike_counts)
        ]

    status = (
        make_polls_for_day("a", 0, [12, 9, 6, 3, 0, 4])
        + make_polls_for_day("a", 3, [0, 3, 6, 7])
        + make_polls_for_day("odd", 0, [2, 2])
    )
    assert given(info=[listing("a"), listing("odd", 5)], status=status)(
        "station_target_levels"
    ) == [
        ("a", "weekday", 10, 1, 10, 2, 0, 7),
        ("a", "weekend", 10, 1, 3, 0, 0, 2),
        ("odd", "weekday", 5, 1, 2, 0, 0, 0),
    ]


def test_outages_use_first_matching_state_and_span_gaps(given):
    flags = {
        0: (0, 0, 0),
        1: (1, 0, 0),
        50: (None, 0, 0),
        51: (1, 0, 2),
        52: (None, None, None),
        53: (1, 1, 0),
    }
    status = [
        make_poll(
            hour(n), is_installed=installed, is_renting=renting, is_returning=returning
        )
        for n, (installed, renting, returning) in flags.items()
    ]
    assert given(status=status)("service_outages") == [
        ("1", hour(0), hour(1), "not_installed", 1),
        ("1", hour(1), hour(51), "closed", 2),
        ("1", hour(51), hour(52), "no_rentals", 1),
        ("1", hour(53), None, "no_returns", 1),
    ]


def test_vehicle_counts_average_duplicates_and_skip_invalid_items(given):
    def make_vehicle_poll(station, *counts):
        items = ", ".join(
            f'{{"vehicle_type_id": "e", "count": {count}}}' for count in counts
        )
        return make_poll(hour(0), station=station, vehicle_types_available=f"[{items}]")

    status = [
        *[make_vehicle_poll("a", 1)] * 3,
        make_vehicle_poll("a", 5, 2.5, '"9"'),
        make_vehicle_poll("b", 0),
        make_vehicle_poll("c", "oops"),
        make_poll(hour(0)),
    ]
    assert given(status=status)("vehicle_type_availability") == [
        ("", hour(0), "e", 2, 2, 1)
    ]


def test_station_history_tracks_changes_removals_and_restaged_rows(given):
    def make_snapshot_row(day, station="a", capacity=10, **columns):
        return listing(station, capacity, snapshot_at=at("05:00", day), **columns)

    history = [
        make_snapshot_row(0),
        make_snapshot_row(1, capacity=99),
        make_snapshot_row(1, short_name="A"),
        make_snapshot_row(2, capacity=None, name="n"),
        make_snapshot_row(4),
    ]
    status = [
        make_poll(at(time, day), 0, 1, "a")
        for time, day in [("04:59", 0), ("05:00", 1), ("09:00", 3)]
    ]
    run = given(
        history=history + [make_snapshot_row(day, "b") for day in range(5)],
        status=status,
    )
    assert run(
        "dim_station_versions",
        "station_id",
        "version_no",
        "valid_from",
        "valid_to",
        "capacity",
    ) == [
        ("a", 1, at("05:00", 0), at("05:00", 2), 10),
        ("a", 2, at("05:00", 2), at("05:00", 3), None),
        ("a", 3, at("05:00", 4), None, 10),
        ("b", 1, at("05:00", 0), None, 10),
    ]
    assert run("station_info_changes") == [
        ("a", at("05:00", 1), "changed", "short_name", 10, 10),
        ("a", at("05:00", 2), "changed", "name,short_name,capacity", 10, None),
        ("a", at("05:00", 3), "removed", "", None, None),
        ("a", at("05:00", 4), "added", "", None, 10),
    ]
    assert run(
        "rpt_point_in_time", "snapshot_at", "station_name", "occupancy_rate"
    ) == [
        (None, None, 0),
        (at("05:00", 1), "", 90),
        (at("05:00", 2), "n", 0),
    ]


def test_feed_checks_deduplicate_polls_and_treat_null_valued_keys_as_present(given):
    base_record = {"station_id": "a", "name": None, "lat": 1, "lon": 1}
    baseline_doc = document(
        1, hour(0), body(base_record, {"capacity": 1}), landed_at=hour(1)
    )
    drifted_doc = document(6, hour(5), body(base_record | {"Capacity": 1}))
    invalid_docs = [
        document(2, hour(1), body({}), http_status=400),
        document(3, hour(2), None, http_status=None, landed_at=at("03:00:00.000001")),
        document(4, hour(3), "{"),
        document(5, hour(4), body()),
    ]
    run = given(info_feed=[baseline_doc, *invalid_docs, drifted_doc, drifted_doc])
    assert run("feed_required_columns") == [("info", 6, "capacity", 1, hour(5), 1)]
    assert run(
        "feed_schema_drift", "poll_id", "key_name", "change_type", "previous_poll_id"
    ) == [
        (6, "Capacity", "added", 1),
        (6, "capacity", "dropped", 1),
    ]
    assert run("feed_poll_health") == [("info", 1, NEW_YEAR, 6, 1, 1, 1, 1, 1, 2, 3, 1)]


def test_quarantine_assigns_first_matching_reason(given):
    cases = [
        (make_poll(hour(0), None, station="1 "), "unlisted_station"),
        (make_poll(hour(1), None, -1), "missing_count"),
        (make_poll(hour(2), 99, -1), "negative_count"),
        (make_poll(hour(3), 6, 5, is_renting=2), "over_capacity"),
        (make_poll(hour(4), 5, 5, is_returning=-1), "bad_flag"),
        (make_poll(hour(5), 5, 5, is_renting=0), None),
        (make_poll(hour(6), 99, 99, station="no docks"), None),
    ]
    run = given(
        info=[listing(capacity=99), listing(), listing("no docks", 0)],
        status=[row for row, _ in cases],
    )
    assert run("status_quarantine", "fetched_at", "reason") == [
        (row["fetched_at"], reason) for row, reason in cases if reason
    ]
    assert run("dq_accepted_values_failures", "column_name", "bad_value") == [
        ("is_renting", 2),
        ("is_returning", -1),
    ]


def test_dq_checks_flag_only_nulls_and_exact_duplicate_keys(given):
    poll = make_poll(at("01:00:00.000001"), is_installed=0, is_renting=0)
    info = [
        listing("a", 0, name=""),
        listing("A", None, name=""),
        listing("b"),
        listing("b"),
    ]
    run = given(info=info, status=[poll, poll])
    assert run("dq_not_null_failures", "column_name") == [
        "capacity",
        "is_returning",
        "is_returning",
        "name",
        "name",
    ]
    assert run("dq_unique_failures") == [
        ("info_name", "", "", 2),
        ("info_station", "b", "", 2),
        ("status_station_poll", "1", "2025-01-01 01:00:00.000001", 2),
    ]


def test_coverage_matches_ids_exactly_and_aliases_resolve_orphans(given):
    status = (
        make_hourly_polls("nn", "ab") * 2
        + make_hourly_polls("  nn", "AB ")
        + make_hourly_polls("n", "other")
    )
    run = given(info=[listing("ab"), listing("ab"), listing("Ab")], status=status)
    assert run(
        "station_coverage_audit",
        "station_id",
        "coverage",
        "listings",
        "status_rows",
        "hour_share",
    ) == [
        ("AB ", "orphan", 0, 2, 0.5),
        ("Ab", "silent", 1, 0, 0),
        ("ab", "matched", 2, 4, 0.5),
        ("other", "orphan", 0, 1, 0.25),
    ]
    assert run("station_id_aliases") == [("AB ", "Ab", 2, 2, hour(2), hour(3))]


def test_freshness_threshold_is_one_hour_inclusive_and_profile_uses_lower_median(given):
    midnight_epoch = 1_735_689_600
    report_times = [*(midnight_epoch - age for age in (0, 3600, 3601, -1)), None]
    run = given(
        status=[
            make_poll(at(f"00:00:00.{n}"), last_reported=ts)
            for n, ts in enumerate(report_times)
        ]
    )
    assert run("station_freshness") == [("1", NEW_YEAR, 5, 2, 1, 1, 1, 3601)]
    profile = {row[1]: row[2:] for row in run("status_column_profile")}
    assert profile["last_reported"] == (
        5,
        1,
        4,
        midnight_epoch - 3601,
        midnight_epoch + 1,
        midnight_epoch - 3600,
    )
    assert profile["is_renting"] == (5, 5, 0, None, None, None)


def test_occupancy_formulas_differ_when_bikes_are_disabled(given):
    run = given(
        info=[listing()],
        status=[
            make_poll(hour(0), 1, 5),
            make_poll(hour(1), 2, 5),
            make_poll(hour(2), None, 1),
        ],
    )
    assert run("occupancy_formula_gap") == [("1", hour(0), 10, 50, 10, NORMAL, EMPTY)]


def test_missing_capacity_is_imputed_with_largest_mode_of_totals(given):
    counts = [(4, 4, None), (4, 4, -3), (4, 4, 1), (9, 0, 0), (-1, 9, 0)]
    status = [
        make_poll(hour(n), bikes, docks, num_bikes_disabled=disabled)
        for n, (bikes, docks, disabled) in enumerate(counts)
    ]
    run = given(
        info=[listing(capacity=0)],
        status=[*status, status[0], make_poll(hour(0), None, station="2")],
    )
    assert run("estimate_missing_capacity") == [
        ("1", "no_capacity", 9, 2, 4),
        ("2", "unlisted", None, 0, 0),
    ]


def test_rows_at_or_before_high_water_mark_are_skipped_and_reported_missing(given):
    first_run_at = datetime(2025, 6, 16, 8, 30)
    late_poll = make_poll(
        first_run_at, staged_at=first_run_at + timedelta(microseconds=1)
    )
    run = given(status=[make_poll(first_run_at), late_poll, late_poll])
    assert run(
        "load_run_counters", "run_no", "rows_loaded", "rows_skipped", "outcome"
    ) == [
        (1, 1, 0, "loaded"),
        (2, 0, 2, "nothing_new"),
        *[(run_no, 0, 0, "nothing_new") for run_no in (3, 4)],
    ]
    assert run("staging_warehouse_reconciliation") == [
        ("1", first_run_at.date(), 3, 1, 2, first_run_at, first_run_at)
    ]


def test_rebalancing_needs_are_truncated_towards_zero_and_ranked_by_size_then_id(given):
    stations = {"a": (11, 11), "b": (10, 99), "c": (30, 27), "d": (11, -4), "e": (0, 0)}
    info = [listing(station, capacity) for station, (capacity, _) in stations.items()]
    run = given(
        info=info,
        status=[
            make_poll(hour(0), 0, docks, station)
            for station, (_, docks) in stations.items()
        ],
    )
    assert run("rebalancing_needs", "station_id", "bikes_to_move", "priority_no") == [
        ("a", 5, 2),
        ("b", 5, 3),
        ("c", 12, 1),
        ("d", -5, 1),
    ]
