"""Tests for building the report when the station dimension is too large to broadcast. All rows are synthetic."""

import pytest

from docklens.operators import shares
from docklens.operators.shares import BUCKET_COLUMN, bucket_by_day, dealt_with_lookup
from docklens.plans import marts
from docklens.plans.marts import ReprocessMode, Sources, build_marts, report_rows
from docklens.plans.models import build_hourly_fact, build_station_report
from docklens.session import BROADCAST_BYTES, ROWS_PER_TASK
from tests.builders import at, make_info_df, listing, make_poll, status_rows, values
from tests.test_large_inputs import get_physical_plan, count_shuffles


@pytest.fixture
def sources(configure):
    """Two days of polls, each spanning several tasks, with stations missing from station info and a null ID."""
    configure(BROADCAST_BYTES.key, "0")
    configure(ROWS_PER_TASK.key, "60")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    timestamps = [at(f"{hour:02}:10", day) for day in (0, 1) for hour in (0, 8, 16)]
    station_ids = [*map(str, range(39)), None]
    status_df = status_rows(
        *(
            make_poll(ts, i, i % 11, station_id)
            for ts in timestamps
            for i, station_id in enumerate(station_ids)
        )
    )
    return Sources(
        make_info_df(
            *(
                listing(station_id, capacity=10 + int(station_id))
                for station_id in station_ids[:30]
            )
        ),
        status_df,
    )


def test_full_build_shuffles_only_fact_and_dimension_once_each(storage, sources):
    build_marts(storage, sources)
    assert count_shuffles(report_rows(storage, storage.fact.read())) == 2
    assert values(storage.report.read()) == values(
        build_station_report(storage.fact.read(), storage.dimension.read())
    )


def test_lookup_is_not_replicated_for_sparse_days(sources):
    sparse_df = status_rows(*(make_poll(at("01:00", day)) for day in range(20)))
    bucketed_df, lookup_df = dealt_with_lookup(
        sparse_df, sources.info, "station_id", "fetched_at"
    )
    assert values(bucketed_df.drop(BUCKET_COLUMN)) == values(sparse_df)
    assert values(lookup_df.drop(BUCKET_COLUMN)) == values(sources.info)


def test_new_hours_use_updated_dimension_without_shuffling_report_rows(
    storage, sources, monkeypatch
):
    build_marts(
        storage,
        Sources(
            make_info_df(listing("1", capacity=99)),
            status_rows(make_poll(at("01:00", day=-1))),
        ),
    )
    existing_rows = storage.report.read().collect()
    shuffle_counts = []
    original_upsert = storage.report.upsert_from

    def spy_upsert(watermark, changes_df, key):
        shuffle_counts.append(count_shuffles(changes_df))
        original_upsert(watermark, changes_df, key)

    monkeypatch.setattr(storage.report, "upsert_from", spy_upsert)
    build_marts(storage, sources)
    report_df = storage.report.read()
    expected_new_df = build_station_report(
        build_hourly_fact(sources.status), storage.dimension.read()
    )
    assert shuffle_counts == [2]
    assert report_df.filter("capacity <=> 99").collect() == existing_rows
    assert values(report_df.filter("NOT capacity <=> 99")) == values(expected_new_df)


def test_reprocessing_latest_hour_bounds_report_write_task_size(storage, sources):
    for source_df in (status_rows(make_poll(at("00:10"))), sources.status):
        build_marts(
            storage,
            Sources(sources.info, source_df),
            reprocess=ReprocessMode.WHOLE_HOUR,
        )
    assert len(storage.report.read_from(at("00:00", day=1)).inputFiles()) == 3
    expected_df = build_station_report(
        build_hourly_fact(sources.status), storage.dimension.read()
    )
    assert values(storage.report.read()) == values(expected_df)


def test_only_fact_rows_of_non_broadcast_stations_are_shuffled(
    storage, sources, configure, monkeypatch
):
    configure(BROADCAST_BYTES.key, "1200")
    shuffled_row_counts = []

    def spy_bucketing(fact_df, *args):
        shuffled_row_counts.append(fact_df.count())
        return dealt_with_lookup(fact_df, *args)

    monkeypatch.setattr(marts, "dealt_with_lookup", spy_bucketing)
    for source_df in (sources.status.filter("day(fetched_at) = 1"), sources.status):
        build_marts(storage, Sources(sources.info, source_df))
    expected = values(
        build_station_report(
            build_hourly_fact(sources.status), storage.dimension.read()
        )
    )
    assert 0 < sum(shuffled_row_counts) < 0.75 * len(expected)
    assert values(storage.report.read()) == expected


@pytest.fixture
def travelling(monkeypatch, configure):
    """Capture the shuffled DataFrame of each bucketing call, treating every key as frequent."""
    configure(ROWS_PER_TASK.key, "50")
    shuffled_dfs = []
    original_bucket_fn = shares._deal
    monkeypatch.setattr(shares, "_PROBED", 1.0)
    monkeypatch.setattr(
        shares,
        "_deal",
        lambda *args: shuffled_dfs.append(original_bucket_fn(*args))
        or shuffled_dfs[-1],
    )
    return shuffled_dfs


def test_shuffled_ids_are_dictionary_encoded_up_to_broadcast_limit(
    sources, travelling, configure
):
    configure(BROADCAST_BYTES.key, "450")
    bucketed_df = bucket_by_day(sources.status, "station_id", "fetched_at")
    assert (
        10
        <= travelling[0]
        .filter("station_id IS NOT NULL")
        .select("station_id")
        .distinct()
        .count()
        < 30
    )
    assert values(bucketed_df.drop(BUCKET_COLUMN)) == values(sources.status)


def test_reprocessed_hours_replace_existing_rows_with_partially_broadcast_dimension(
    storage, sources, configure
):
    configure(BROADCAST_BYTES.key, "1200")
    status_df = sources.status.union(
        status_rows(*(make_poll(at("16:40", day=1), station=str(i)) for i in range(39)))
    )
    status_df = status_df.filter("station_id IS NOT NULL")
    for source_df in (status_df.filter("minute(fetched_at) = 10"), status_df):
        build_marts(
            storage,
            Sources(sources.info, source_df),
            reprocess=ReprocessMode.WHOLE_HOUR,
        )
    assert "BroadcastHashJoin" in get_physical_plan(
        report_rows(storage, storage.fact.read())
    )
    assert values(storage.report.read()) == values(
        build_station_report(build_hourly_fact(status_df), storage.dimension.read())
    )
