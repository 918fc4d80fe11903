import random
from datetime import timedelta
from pathlib import Path

import pytest

from docklens.operators.assertions import (
    AcceptedValues,
    NotNull,
    Unique,
    count_failures,
)
from docklens.plans.gate import QualityGateError, check_stored_models
from docklens.plans.marts import STATUS_VIEW, ReprocessMode, Sources, build_marts
from docklens.plans.totals import merge_status_batch, merge_new_status
from tests.builders import (
    at,
    make_df,
    make_info_df,
    listing,
    make_poll,
    make_station_report,
    status_rows,
    values,
)
from tests.compare import assert_same_table


def build(storage, polls, capacity=40, **options):
    """Build all models for one station and return average bike availability from the fact and report tables."""
    build_marts(
        storage,
        Sources(make_info_df(listing(capacity=capacity)), status_rows(*polls)),
        **options,
    )
    return values(storage.fact.read(), "avg_bikes_available"), values(
        storage.report.read(), "available_bikes"
    )


def test_default_incremental_build_excludes_poll_at_watermark_and_leaves_report_stale(
    storage,
):
    polls = [make_poll(at("03:00"), 10), make_poll(at("03:20"), 20)]
    assert build(storage, polls) == ([15], [15])
    assert build(storage, polls) == ([20], [15])
    polls.append(make_poll(at("03:40"), 30))
    assert build(storage, polls) == ([25], [15])
    assert build(storage, polls, full_refresh=True) == ([20], [20])


def test_incremental_build_preserves_existing_rows_and_ignores_late_hours(storage):
    polls = [make_poll(at("03:00"), 10)]
    build(storage, polls)
    assert build(storage, [*polls, make_poll(at("02:50"), 99)]) == ([10], [10])


def test_historical_rows_keep_original_station_attributes(storage):
    polls = [make_poll(at("03:20"))]
    build(storage, polls, capacity=40)
    build(storage, [*polls, make_poll(at("04:10"))], capacity=50)
    assert values(storage.report.read(), "hour_ts", "capacity") == [
        (at("03:00"), 40),
        (at("04:00"), 50),
    ]


def test_whole_hour_reprocessing_matches_full_build_for_on_time_data(storage):
    rng = random.Random(1)
    timestamps = [at("22:00") + timedelta(minutes=20 * step) for step in range(12)]
    polls = [
        make_poll(ts, rng.randint(0, 9), rng.randint(0, 9), station)
        for ts in timestamps
        for station in "12"
    ]
    for poll_count in (0, 2, 15, 24, 24):
        build(storage, polls[:poll_count], reprocess=ReprocessMode.WHOLE_HOUR)
    assert_same_table(
        storage.report.read(),
        make_station_report([listing(capacity=40)], polls).drop("region_id"),
    )


def test_model_selection_views_and_descriptions(spark, storage):
    sources = Sources(make_info_df(listing()), status_rows(make_poll(at("01:00"))))
    with pytest.raises(ValueError, match="dim_stations"):
        build_marts(storage, sources, ["dim_stations"])
    with pytest.raises(FileNotFoundError):
        build_marts(storage, sources, ["rpt_station_metrics"])
    assert build_marts(storage, sources, ["fct_station_status_hourly"]) == [
        "fct_station_status_hourly"
    ]
    assert not storage.dimension.exists()
    built_models = build_marts(storage, sources, ["rpt_station_metrics", "dim_station"])
    assert built_models == ["dim_station", "rpt_station_metrics"]

    assert spark.table(STATUS_VIEW).count() == 1
    for model, table in storage.models.items():
        assert table.description() == model.description
        assert all(field.metadata["comment"] for field in table.read().schema)


def test_assertions_count_failing_rows_and_duplicate_values():
    df = make_df(
        "k string, s string",
        [("a", "x"), ("a", "y"), ("a", None), ("b", "x"), (None, "x"), (None, "y")],
    )
    checks = [NotNull("k"), Unique("k"), AcceptedValues("s", ("x",)), Unique("s")]
    assert values(count_failures(df, checks)) == [
        ("k", "not_null", 6, 2),
        ("k", "unique", 6, 1),
        ("s", "accepted_values", 6, 2),
        ("s", "unique", 6, 2),
    ]
    assert values(count_failures(df.limit(0), checks[:1])) == [("k", "not_null", 0, 0)]


def test_quality_gate_fails_until_duplicates_are_removed(storage):
    polls = [make_poll(at("01:00", day)) for day in range(3)]
    build(storage, polls[:2])
    assert len(check_stored_models(storage).results) == 11

    storage.fact.append(storage.fact.read_from(at("00:00", day=1)))
    build(storage, polls)
    for _ in range(2):
        with pytest.raises(
            QualityGateError,
            match="unique on fct_station_status_hourly.station_id_hour_ts: 1 failing",
        ):
            check_stored_models(storage).raise_if_failed()
    build(storage, polls, full_refresh=True)
    assert check_stored_models(storage).passed


def test_quality_gate_detects_duplicates_in_previously_validated_partition(storage):
    polls = [make_poll(at("01:00", day)) for day in range(3)]
    for _ in range(2):
        build(storage, polls, full_refresh=True)
        assert check_stored_models(storage).passed
    storage.report.append(storage.report.read_partitions(["2025-01-01"]))
    build(storage, polls)
    failed_checks = [
        result for result in check_stored_models(storage).results if result.failures
    ]
    assert failed_checks == [
        ("rpt_station_metrics", "station_id_hour_ts", "unique", 4, 1)
    ]


def test_late_row_reaggregates_only_affected_hour(storage):
    totals = storage.hour_table("marts", "totals")
    merge_status_batch(
        totals,
        0,
        status_rows(*(make_poll(at(f"{hour:02}:00"), bikes=2) for hour in range(24))),
    )
    merged_rows = []
    merge_status_batch(
        totals,
        1,
        status_rows(make_poll(at("05:30"), bikes=4)),
        lambda df: merged_rows.extend(df.collect()) or df,
    )
    assert [row.hour_ts for row in merged_rows] == [at("05:00")]
    assert values(totals.read(), "avg_bikes_available") == [2] * 23 + [3]


def test_retry_of_partially_written_batch_is_idempotent(storage):
    totals = storage.hour_table("marts", "totals")
    first_day_poll = make_poll(at("01:00"), bikes=2)
    second_day_poll = make_poll(at("01:00", day=1), bikes=4)
    for polls in (
        [first_day_poll],
        [first_day_poll, second_day_poll],
        [first_day_poll, second_day_poll],
    ):
        merge_status_batch(totals, 7, status_rows(*polls))
    assert values(totals.read(), "avg_bikes_available", "source_rows") == [
        (2, 1),
        (4, 1),
    ]
    with pytest.raises(ValueError, match="is past batch 0"):
        merge_status_batch(totals, 0, status_rows(first_day_poll))


def test_late_rows_are_merged_exactly_once_after_interrupted_run(storage, tmp_path):
    totals = storage.hour_table("marts", "totals")
    progress_dir = str(tmp_path / "progress")
    polls = [make_poll(at("01:00"), bikes=2), make_poll(at("01:00", day=3))]
    merge_new_status(status_rows(), totals, progress_dir)
    merge_new_status(status_rows(*polls), totals, progress_dir)
    Path(progress_dir, "2.done").unlink()

    polls.append(make_poll(at("01:30"), bikes=5, staged_at=at("00:00", day=9)))
    assert merge_new_status(status_rows(*polls), totals, progress_dir) == 3
    merged_rows = values(
        totals.read(), "avg_bikes_available", "source_rows", "first_batch", "last_batch"
    )
    assert merged_rows == [(3.5, 2, 2, 3), (5, 1, 2, 2)]
