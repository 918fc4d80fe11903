"""Tests that landing documents are read in small splits, since their bodies are much larger once decompressed.

All documents are synthetic.
"""

import pytest
from pyspark.sql import functions as F

from docklens.plans import ingest
from docklens.plans.hourly import Step, run_hourly
from docklens.plans.ingest import stage_status
from docklens.session import BROADCAST_BYTES, SPLIT_BYTES
from docklens.sources.documents import select_staged_records
from docklens.sources.feeds import INFO_FEED, STATUS_FEED, read_landing_feed
from docklens.sources.polls import BODY_BYTES, Polls, repartition_documents
from docklens.streaming import loads
from docklens.streaming.queries import stream_status_ingest
from tests.builders import at, body, document, documents, values
from tests.test_large_inputs import get_physical_plan

NUM_FILES = 6
NUM_POLLS = 40


@pytest.fixture
def landing(tmp_path, configure):
    """Landing directory with one document per file. Each file fills a small split, but all fit in a default one."""
    landing_df = documents(
        *(
            document(i, at(f"0{i}:00"), body({"station_id": "a", "new": i}))
            for i in range(NUM_FILES)
        )
    )
    path = str(tmp_path / f"{STATUS_FEED.landing_name}.parquet")
    landing_df.repartitionById(NUM_FILES, F.col("poll_id").cast("int")).write.parquet(
        path
    )
    configure("spark.sql.files.minPartitionNum", "1")
    configure(SPLIT_BYTES.key, "10000")
    configure(BODY_BYTES.key, "50")
    return str(tmp_path)


def test_staging_reads_small_splits(spark, storage, landing):
    original_conf = spark.conf.getAll
    with_partition_id_df = read_landing_feed(spark, landing, STATUS_FEED).withColumn(
        "system_id", F.spark_partition_id().cast("bigint")
    )
    stage_status(with_partition_id_df, storage.staged_status)
    assert values(
        select_staged_records(storage.staged_status.read()), "system_id"
    ) == list(range(NUM_FILES))
    assert spark.conf.getAll == original_conf


def test_streaming_ingest_reads_small_splits(spark, landing, monkeypatch):
    partition_counts = []
    original_polls_cls = loads.Polls
    monkeypatch.setattr(
        loads,
        "Polls",
        lambda batch_df: partition_counts.append(batch_df.rdd.getNumPartitions())
        or original_polls_cls(batch_df),
    )
    assert values(stream_status_ingest(spark, landing), "poll_id") == list(
        range(NUM_FILES)
    )
    assert partition_counts == [1, 1, NUM_FILES - 2]


@pytest.fixture
def backlog(configure):
    """Poll backlog that exceeds the broadcast limit, with tasks sized for two document bodies each."""
    payload = body({"station_id": "a", "num_bikes_available": 3})
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_BYTES.key, "500")
    configure(BODY_BYTES.key, str(2 * len(payload)))
    return documents(
        *(document(poll_id, at("01:10"), payload) for poll_id in range(NUM_POLLS))
    )


def test_backlog_is_filtered_in_small_partitions_without_sorting(backlog):
    selected_df = (
        Polls(backlog).without(F.broadcast(backlog.filter("poll_id < 5"))).documents()
    )
    assert "Sort" not in get_physical_plan(selected_df)
    assert selected_df.rdd.getNumPartitions() >= NUM_POLLS // 2
    assert values(selected_df, *backlog.columns) == values(
        backlog.filter("poll_id >= 5")
    )


def test_body_sizes_are_computed_in_small_splits(spark, landing):
    one_file_per_task_check = F.assert_true(
        F.monotonically_increasing_id() % (1 << 33) == 0, "a task read two files"
    )
    landing_df = read_landing_feed(spark, landing, STATUS_FEED).withColumn(
        "body", F.when(one_file_per_task_check.isNull(), F.col("body"))
    )
    original_conf = spark.conf.getAll
    assert values(repartition_documents(landing_df), "poll_id") == list(
        range(NUM_FILES)
    )
    assert spark.conf.getAll == original_conf


def test_backlog_with_few_duplicates_is_deduplicated_without_second_shuffle(backlog):
    deduplicated_df = Polls(backlog.union(backlog.filter("poll_id < 3"))).documents()
    assert (
        get_physical_plan(deduplicated_df).count("ShuffledHashJoin"),
        get_physical_plan(deduplicated_df).count("SortMergeJoin"),
    ) == (1, 0)
    assert values(deduplicated_df, *backlog.columns) == values(backlog)


def test_restarted_job_stages_backlog_once_without_sort_merge_join(
    spark, storage, backlog, tmp_path, monkeypatch
):
    info_documents_df = documents(
        document(99, at("01:00"), body({"station_id": "a", "capacity": 9}))
    )
    for feed, landing_df in (
        (STATUS_FEED, backlog.union(backlog.filter("poll_id < 15"))),
        (INFO_FEED, info_documents_df),
    ):
        landing_df.write.parquet(str(tmp_path / f"{feed.landing_name}.parquet"))
    plans = []
    original_open_documents = ingest.open_documents
    monkeypatch.setattr(
        ingest,
        "open_documents",
        lambda df: plans.append(get_physical_plan(df)) or original_open_documents(df),
    )
    for stop_after in (Step.STAGING, Step.WAREHOUSE, None):
        run_hourly(spark, str(tmp_path), storage.root, stop_after=stop_after)
    assert ["SortMergeJoin" in plan for plan in plans] == [False, False]
    assert values(storage.status.read(), "poll_id") == list(range(NUM_POLLS))
    assert values(storage.report.read(), "capacity", "available_bikes") == [(9, 3)]
