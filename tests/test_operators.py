"""Compare the skew-safe operators with plain Python reference implementations on inputs with a hot key."""

import functools
import itertools
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.operators.allocation import allocate_fifo
from docklens.operators.asof import join_as_of
from docklens.operators.grouping import keep_last, with_group_totals
from docklens.operators.lookup import join_lookup
from docklens.operators.sequences import BlockedTimeline, Timeline, apply_over_timelines
from docklens.operators.skew import find_hot_keys
from docklens.operators.spans import events_to_spans, merge_spans
from docklens.session import BROADCAST_BYTES, ROWS_PER_TASK
from tests.builders import at, make_df, values

pytestmark = pytest.mark.usefixtures("many_tasks")

EVENT_COLUMNS = "key string, t timestamp_ntz, state int"


@pytest.fixture
def timelines():
    rng = random.Random(3)

    def make_events(key, count, step):
        offsets = sorted(rng.sample(range(900), count))
        return [
            (key, at("00:00") + n * step, rng.choice([0, 0, 0, 1])) for n in offsets
        ]

    row_counts = {"busy": 400, "usual": 25, "rare": 4, "single": 1}
    sparse_timelines = {
        key: make_events(key, count, timedelta(minutes=1))
        for key, count in row_counts.items()
    }
    return sparse_timelines | {"burst": make_events("burst", 120, timedelta(seconds=1))}


@pytest.fixture
def events(timelines):
    return make_df(EVENT_COLUMNS, itertools.chain(*timelines.values()))


@pytest.fixture(params=[Timeline, BlockedTimeline])
def timeline(request):
    return request.param(["key"], ["t"])


def test_lag_and_lead(timelines, events, timeline):
    result_df = timeline.with_next(timeline.with_previous(events, "t"), "t")
    expected = []
    for key, rows in sorted(timelines.items()):
        timestamps = [None, *(ts for _, ts, _ in rows), None]
        expected += [
            (key, timestamps[n + 1], timestamps[n], timestamps[n + 2])
            for n in range(len(rows))
        ]
    assert values(result_df, "key", "t", "previous_t", "next_t") == expected


def test_state_runs(timelines, events, timeline):
    expected = []
    for key, rows in sorted(timelines.items()):
        runs = [list(run) for _, run in itertools.groupby(rows, key=lambda row: row[2])]
        end_times = [*(run[0][1] for run in runs[1:]), None]
        expected += [
            (key, run[0][1], end, run[0][2], len(run))
            for run, end in zip(runs, end_times, strict=True)
        ]
    assert (
        values(
            timeline.runs(events, "state"),
            "key",
            "started_at",
            "ended_at",
            "state",
            "rows",
        )
        == expected
    )


def test_latest_versions_deduplicates_by_key_and_timestamp(timeline):
    early, late = at("01:00"), at("02:00")
    df = make_df(
        EVENT_COLUMNS,
        [
            ("k", early, 2),
            ("k", early, 1),
            ("k", early, 2),
            ("k", late, 0),
            ("j", late, 5),
        ],
    )
    assert values(timeline.latest_versions(df, "state")) == [
        ("j", late, 5),
        ("k", early, 2),
        ("k", late, 0),
    ]


def test_hot_keys_just_above_threshold_are_detected_deterministically(spark, configure):
    configure(ROWS_PER_TASK.key, "5000")
    row_counts = {"above": 5001, "borderline": 4000, "small": 2000}
    dfs = (
        spark.range(50 * count).selectExpr(f"'{prefix}' || id % 50 AS key")
        for prefix, count in row_counts.items()
    )
    df = functools.reduce(DataFrame.union, dfs)
    hot_keys = set(find_hot_keys(df, "key"))
    assert {key for key in hot_keys if "borderline" not in key} == {
        f"above{n}" for n in range(50)
    }
    assert set(find_hot_keys(df, "key")) == hot_keys


def test_only_hot_keys_are_split_and_all_rows_are_preserved(events, configure):
    configure(ROWS_PER_TASK.key, "200")
    input_df = events.union(make_df(EVENT_COLUMNS, [(None, at("00:00"), 0)]))

    def add_split_flag(df, timeline):
        return df.withColumn("is_split", F.lit(isinstance(timeline, BlockedTimeline)))

    flagged_df = apply_over_timelines(input_df, "key", "t", add_split_flag)
    assert values(flagged_df.drop("is_split")) == values(input_df)
    assert set(values(flagged_df.filter("is_split"), "key")) == {None, "busy"}


def test_incremental_span_merge_matches_single_pass(timelines, events):
    max_gap, expected = timedelta(minutes=4), []
    for key, ts, _ in sorted(itertools.chain(*timelines.values())):
        if expected and expected[-1][0] == key and ts - expected[-1][2] <= max_gap:
            expected[-1] = (key, expected[-1][1], ts, expected[-1][3] + 1)
        else:
            expected.append((key, ts, ts, 1))

    def sessionize(df):
        return merge_spans(events_to_spans(df, ["key"], "t"), ["key"], max_gap)

    assert values(sessionize(events)) == expected
    partial_sessions_df = sessionize(events.filter("state = 0")).union(
        sessionize(events.filter("state = 1"))
    )
    assert values(merge_spans(partial_sessions_df, ["key"], max_gap)) == expected


@pytest.mark.parametrize("order", [["n"], ["n", "key"]])
def test_keep_last_returns_entire_row_including_nulls(order):
    df = make_df(
        "key string, n int, `a.b` string",
        [("k", 1, "old"), ("k", 2, None), ("k", 2, None), ("j", 0, "x")],
    )
    assert values(keep_last(df, ["key"], order, count_as="rows")) == [
        ("j", 0, "x", 1),
        ("k", 2, None, 3),
    ]


def test_group_totals(timelines, events):
    totals_df = with_group_totals(
        events, ["key"], "t", size=(F.sum, F.lit(1)), first=(F.min, "t")
    )
    expected = sorted(
        (key, len(rows), rows[0][1]) for key, rows in timelines.items() for _ in rows
    )
    assert values(totals_df, "key", "size", "first") == expected


def test_join_salts_hot_key_when_lookup_is_too_large_to_broadcast(events, configure):
    lookup_df = make_df(
        "key string, label string", [("busy", "B"), ("rare", "R"), ("unused", "U")]
    )
    broadcast_df = join_lookup(events, lookup_df, "key", salt_by="t")
    configure(BROADCAST_BYTES.key, "0")
    configure(ROWS_PER_TASK.key, "100")
    salted_df = join_lookup(events, lookup_df, "key", salt_by="t")
    assert (
        values(salted_df)
        == values(broadcast_df)
        == values(events.join(lookup_df, "key", "left"))
    )
    assert (
        max(
            values(
                salted_df.groupBy(F.spark_partition_id()).agg(
                    F.count("label").alias("n")
                ),
                "n",
            )
        )
        < 150
    )


def test_as_of_join_includes_version_start_time():
    versions_df = make_df(
        "key string, t int, v string",
        [("a", 2, "first"), ("a", 4, None), ("b", 1, "other")],
    )
    joined_df = join_as_of(
        make_df("key string, t int", [("a", t) for t in range(1, 6)]),
        versions_df,
        ["key"],
        "t",
    )
    assert values(joined_df, "t", "v") == [
        (1, None),
        (2, "first"),
        (3, "first"),
        (4, None),
        (5, None),
    ]


@pytest.mark.parametrize("rows_per_task", [500_000, 7])
def test_fifo_allocation_matches_unit_by_unit_reference(
    configure, many_tasks, rows_per_task
):
    configure("spark.docklens.rowsPerTask", str(rows_per_task))
    rng = random.Random(8)
    left, right = (
        [(rng.choice(groups), n, rng.randint(1, 4)) for n in range(30)]
        for groups in ("aaabl", "aabbr")
    )
    expected = Counter()
    for group in "ab":
        units = (
            [n for key, n, amount in side if key == group for _ in range(amount)]
            for side in (left, right)
        )
        expected.update(zip(*units, strict=False))
    allocated_df = allocate_fifo(
        make_df("g string, l int, n int", left),
        make_df("g string, r int, n int", right),
        "g",
        "n",
    )
    assert values(allocated_df) == sorted(
        (*pair, count) for pair, count in expected.items()
    )
