"""Tests that jobs produce the same results and counters when tasks fail midway and are retried."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark import TaskContext

from docklens.plans.loads import load_table
from docklens.plans.marts import ReprocessMode, Sources, build_marts
from docklens.plans.storage import INFO_TABLE, STATUS_TABLE
from docklens.runtime import reliable_checkpoint
from tests.builders import (
    at,
    make_info_df,
    listing,
    make_poll,
    make_station_report,
    status_rows,
    values,
)
from tests.compare import assert_same_table

POLLS = [
    make_poll(
        at(f"{n % 24:02}:10", day=n % 3), bikes=n % 7, docks=n % 11, station=str(n % 5)
    )
    for n in range(90)
]
LISTINGS = [listing(str(n)) for n in range(4)]


def fail_first_attempt(df):
    """Return the same rows, with each task failing its first attempt after emitting all its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return df.coalesce(2).mapInArrow(yield_then_fail, df.schema)


def test_loads_write_and_count_each_row_once_after_task_retries(storage):
    sources = {
        INFO_TABLE: make_info_df(*LISTINGS),
        STATUS_TABLE: status_rows(*POLLS),
        "archive": status_rows(*POLLS),
    }
    for table_name, df in sources.items():
        assert (
            load_table(storage, fail_first_attempt(df), table_name).rows_loaded
            == df.count()
        )
        assert values(
            storage.table("warehouse", table_name).read(), "record_id"
        ) == values(df, "record_id")


def test_builds_and_upserts_are_unaffected_by_task_retries(storage):
    sources = Sources(
        fail_first_attempt(make_info_df(*LISTINGS)),
        fail_first_attempt(status_rows(*POLLS)),
    )
    for _ in range(2):
        build_marts(storage, sources, reprocess=ReprocessMode.WHOLE_HOUR)
    assert_same_table(
        storage.report.read(), make_station_report(LISTINGS, POLLS).drop("region_id")
    )


def test_reliable_checkpoint_writes_to_shared_checkpoint_directory(spark):
    checkpointed_df = reliable_checkpoint(status_rows(*POLLS))
    assert "ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString().decode()
    assert any(
        Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*/part-*")
    )
