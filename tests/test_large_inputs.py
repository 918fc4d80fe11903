"""Tests for shuffles and partitioning of inputs that span many tasks, using lowered limits and synthetic rows."""

import pytest

from docklens.analytics.network import aggregate_fleet_by_vehicle_type
from docklens.dashboard.queries import dashboard_from_stored_report
from docklens.operators import assertions
from docklens.operators.shares import BUCKET_COLUMN, bucket_by_day
from docklens.plans.backfill import DateRange, backfill_fact
from docklens.plans.marts import (
    ReprocessMode,
    Sources,
    build_fact,
    build_marts,
    refresh_fact,
)
from docklens.plans.models import (
    FACT_COLUMNS,
    REPORT_COLUMNS,
    build_hourly_fact,
    build_regional_report,
    build_station_report,
)
from docklens.plans.queries import rpt_station_metrics
from docklens.plans.totals import merge_new_status
from docklens.quality.audits import reconcile
from docklens.session import BROADCAST_BYTES, ROWS_PER_TASK, SPLIT_BYTES
from docklens.sources.polls import BODY_BYTES, Polls
from docklens.sources.tables import Table
from docklens.spatial import walking
from docklens.streaming import loads
from docklens.streaming.runner import ParquetFileStream
from tests.builders import (
    at,
    body,
    document,
    documents,
    make_df,
    make_info_df,
    listing,
    make_poll,
    make_station_report,
    status_rows,
    values,
)


@pytest.fixture
def status(configure):
    """Two days of polls, including one heavily skewed station ID and a null station ID."""
    configure(ROWS_PER_TASK.key, "100")
    timestamps = [
        at(f"{hour:02}:10", day) for day in (0, 1) for hour in range(0, 24, 2)
    ]
    station_ids = [*"abcdefghi", None, *["flood"] * 10]
    return status_rows(
        *(
            make_poll(ts, i, ts.hour % 11, station_id)
            for ts in timestamps
            for i, station_id in enumerate(station_ids)
        )
    )


@pytest.fixture
def shuffles(monkeypatch):
    """Record the shuffle count of each table's most recent write, keyed by table name."""
    shuffle_counts, original_write = {}, Table._write

    def spy_write(table, df, *args):
        shuffle_counts[table.path.rpartition("/")[2]] = count_shuffles(df)
        return original_write(table, df, *args)

    monkeypatch.setattr(Table, "_write", spy_write)
    return shuffle_counts


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df) -> int:
    return get_physical_plan(df).count("- Exchange ")


@pytest.mark.parametrize("broadcast_bytes", ["1", "100000"])
def test_bucketing_preserves_rows_and_splits_large_days_and_skewed_keys(
    status, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES.key, broadcast_bytes)
    bucketed_df = bucket_by_day(status, "station_id", "fetched_at")
    assert values(bucketed_df.drop(BUCKET_COLUMN)) == values(status)
    assert max(values(bucketed_df.groupBy(BUCKET_COLUMN).count(), "count")) < 150
    assert count_shuffles(bucketed_df.groupBy(BUCKET_COLUMN, "station_id").count()) == 1


def test_build_fact_uses_one_shuffle(storage, status, shuffles):
    build_fact(storage, status)
    assert shuffles["fct_station_status_hourly"] == 1
    assert values(storage.fact.read()) == values(build_hourly_fact(status))


def test_uniqueness_check_ignores_hash_collisions(monkeypatch):
    monkeypatch.setattr(assertions.F, "xxhash64", assertions.F.length)
    df = make_df("k string", [("a",), ("b",), ("cc",), ("cc",), (None,), (None,)])
    assert values(assertions.count_failures(df, [assertions.Unique("k")])) == [
        ("k", "unique", 6, 1)
    ]


def test_sorted_write_uses_small_splits_and_restores_session_conf(
    spark, storage, tmp_path, configure
):
    spark.range(32, numPartitions=32).write.parquet(str(tmp_path / "source"))
    configure("spark.sql.files.minPartitionNum", "1")
    configure(SPLIT_BYTES.key, "10000")
    original_conf = spark.conf.getAll
    table = storage.table("warehouse", "copy", ("id",))
    table.replace(spark.read.parquet(str(tmp_path / "source")))
    assert len(table.read().inputFiles()) == 32
    assert spark.conf.getAll == original_conf


def test_deduplication_uses_one_shuffle(storage, status, tmp_path, shuffles):
    stream = ParquetFileStream(
        lambda df: loads.deduplicate_status(df, storage.status),
        str(tmp_path / "stream"),
    )
    status = status.union(
        status_rows(*(make_poll(at("01:00", day)) for day in range(2, 6)))
    )
    stream.deliver(status.filter("record_id % 7 = 0"))
    stream.deliver(status.union(status.filter("record_id % 5 = 0")))
    assert shuffles["raw_station_status"] == 1
    assert values(storage.status.read()) == values(status)


def test_refresh_compares_old_and_new_hours_in_one_shuffle(storage, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    unchanged_poll = make_poll(at("01:00"))
    removed_poll = make_poll(at("04:00"))
    build_fact(
        storage,
        status_rows(unchanged_poll, removed_poll, make_poll(at("02:00"), bikes=None)),
    )
    changes_df = refresh_fact(
        storage,
        status_rows(
            unchanged_poll,
            make_poll(at("02:00"), bikes=2),
            make_poll(at("03:00"), bikes=3),
        ),
    )
    assert count_shuffles(changes_df) == 1
    assert values(changes_df, "change_type", "old_bikes", "new_bikes") == [
        ("added", None, 3),
        ("changed", None, 2),
    ]


@pytest.fixture
def folder(status, tmp_path, configure):
    """Data directory of status and station info, with automatic broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    status.write.parquet(str(tmp_path / "raw_station_status.parquet"))
    make_info_df(listing("a"), listing("b", capacity=20)).write.parquet(
        str(tmp_path / "raw_station_info.parquet")
    )
    return str(tmp_path)


def test_full_report_shuffles_status_and_info_once_each(spark, folder, shuffles):
    report_df = rpt_station_metrics(spark, folder)
    assert shuffles["rpt_station_metrics"] == 2
    assert values(report_df) == values(
        build_regional_report(spark, folder), *REPORT_COLUMNS
    )


def test_reconcile_shuffles_only_aggregates_of_staged_rows(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    loaded_poll = make_poll(at("01:00"))
    missing_poll = make_poll(at("02:00"))
    null_id_poll = make_poll(at("03:00"), record_id=None)
    result_df = reconcile(
        status_rows(loaded_poll, loaded_poll, missing_poll, missing_poll, null_id_poll),
        status_rows(loaded_poll, loaded_poll, null_id_poll),
    )
    assert count_shuffles(result_df) == 1
    assert values(result_df) == [
        ("1", at("00:00").date(), 5, 2, 3, at("02:00"), at("03:00"))
    ]


def test_alternatives_are_joined_per_day_and_counted_per_hour(monkeypatch):
    point_counts = []
    original_join_within = walking.join_within

    def spy_join_within(points_df, *args, **kwargs):
        point_counts.append(points_df.count())
        return original_join_within(points_df, *args, **kwargs)

    monkeypatch.setattr(walking, "join_within", spy_join_within)
    timestamps = [at("00:00"), at("05:00"), at("23:00")]
    polls = [make_poll(ts, docks=10, station="a") for ts in timestamps]
    polls += [
        make_poll(timestamps[0], docks=5, station="b"),
        make_poll(timestamps[2], docks=10, station="b"),
    ]
    alternatives_df = walking.alternatives(
        make_station_report([listing("a"), listing("b")], polls)
    )
    assert point_counts == [2]
    assert values(
        alternatives_df, "station_id", "hour_ts", "neighbours", "alternatives"
    ) == [
        ("a", timestamps[0], 1, 1),
        ("a", timestamps[1], 0, 0),
        ("a", timestamps[2], 1, 0),
        ("b", timestamps[2], 1, 0),
    ]


def test_dashboard_report_shuffles_status_and_info_once_each(spark, folder, shuffles):
    dashboard_from_stored_report(spark, folder)
    assert shuffles["rpt_station_metrics"] == 2


def test_vehicle_counts_are_shuffled_once_before_regional_aggregation(
    status, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    status = status.fillna(
        {"vehicle_types_available": '[{"vehicle_type_id": "classic", "count": 2}]'}
    )
    fleet_df = aggregate_fleet_by_vehicle_type(
        status, make_info_df(listing("flood", region_id="north"))
    )
    assert count_shuffles(fleet_df) == 2
    assert (
        values(fleet_df, "region_id", "stations", "vehicles")
        == [("", 10, 20)] * 24 + [("north", 1, 2)] * 24
    )


def test_multi_day_backfill_uses_one_shuffle(storage, status, shuffles):
    build_fact(storage, status.filter("station_id = 'a'"))
    backfill_fact(
        storage, status, DateRange(at("00:00").date(), at("00:00", day=9).date())
    )
    assert shuffles["fct_station_status_hourly"] == 1
    assert values(storage.fact.read()) == values(build_hourly_fact(status))


def test_document_partition_count_scales_with_total_body_size(configure):
    payload = body({"station_id": "a"})
    landing_df = documents(
        *(document(poll_id, at("01:00"), payload) for poll_id in range(300))
    )
    configure(BODY_BYTES.key, str(2 * len(payload)))
    selected_df = Polls(landing_df).documents()
    assert selected_df.rdd.getNumPartitions() == 150
    assert values(selected_df, "poll_id") == list(range(300))


def test_append_skips_loaded_polls_without_shuffling_records(
    storage, shuffles, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    schema = "poll_id bigint, station_id string, fetched_at timestamp_ntz"
    records_df = make_df(
        schema, [(1, "a", at("01:00")), (1, "b", at("01:00")), (2, "a", at("02:00"))]
    )
    storage.status.append(records_df.filter("poll_id = 1"))
    loads._append_new_rows(
        storage.status,
        records_df,
        "poll_id",
        loads._collect_daily_key_ranges(records_df, "poll_id"),
    )
    assert shuffles["raw_station_status"] == 0
    assert values(storage.status.read()) == values(records_df)


def test_building_models_separately_shuffles_fact_once_and_not_report(
    storage, status, shuffles
):
    sources = Sources(make_info_df(listing("a")), status)
    for model_name in (
        "dim_station",
        "fct_station_status_hourly",
        "rpt_station_metrics",
    ):
        build_marts(storage, sources, [model_name])
    assert (shuffles["fct_station_status_hourly"], shuffles["rpt_station_metrics"]) == (
        1,
        0,
    )
    assert values(storage.report.read()) == values(
        build_station_report(build_hourly_fact(status), storage.dimension.read())
    )


def test_incremental_build_shuffles_new_hours_once(storage, status, monkeypatch):
    info_df = make_info_df(listing("a"))
    shuffle_counts = []
    original_upsert = type(storage.fact).upsert_from

    def spy_upsert(table, watermark, changes_df, key):
        shuffle_counts.append(count_shuffles(changes_df))
        original_upsert(table, watermark, changes_df, key)

    monkeypatch.setattr(type(storage.fact), "upsert_from", spy_upsert)
    for source_df in (status_rows(make_poll(at("00:10"), station="a")), status):
        build_marts(storage, Sources(info_df, source_df))
    assert shuffle_counts == [1, 0]
    assert values(storage.fact.read()) == values(build_hourly_fact(status))


def test_reprocessing_latest_hour_bounds_write_task_size_and_matches_full_build(
    storage, status
):
    info_df = make_info_df(listing("a"))
    for source_df in (status_rows(make_poll(at("00:10"), station="a")), status):
        build_marts(
            storage, Sources(info_df, source_df), reprocess=ReprocessMode.WHOLE_HOUR
        )
    assert len(storage.fact.read_from(at("00:00", day=1)).inputFiles()) == 3
    assert values(storage.report.read()) == values(
        build_station_report(build_hourly_fact(status), storage.dimension.read())
    )


def test_late_rows_are_merged_with_one_shuffle(storage, status, tmp_path, shuffles):
    late_df = status_rows(
        *(
            make_poll(at("02:20", day), station="a", staged_at=at("00:00", day=9))
            for day in range(6)
        )
    )
    totals_table = storage.hour_table("marts", "totals")
    for source_df in (status, status.union(late_df)):
        merge_new_status(source_df, totals_table, str(tmp_path / "progress"))
        assert shuffles["totals"] == 1
    assert values(totals_table.read(), *FACT_COLUMNS) == values(
        build_hourly_fact(status.union(late_df))
    )
