from pathlib import Path

import pytest

from docklens.cli import main
from docklens.plans.backfill import DateRange, backfill_fact
from docklens.plans.ingest import stage_status
from docklens.plans.loads import load_table
from docklens.plans.marts import Sources, build_fact, build_marts
from docklens.plans.storage import STATUS_TABLE
from docklens.sources.documents import select_staged_records
from tests.builders import (
    at,
    body,
    document,
    documents,
    make_info_df,
    listing,
    make_poll,
    status_rows,
    values,
)


def test_backfill_adds_late_arriving_data_to_report_without_rewriting_other_partitions(
    spark, storage, tmp_path
):
    def make_response(poll_id, fetched_at, docks, **columns):
        return document(
            poll_id,
            fetched_at,
            body({"station_id": "1", "num_docks_available": docks}),
            **columns
        )

    def list_second_day_files():
        return set(
            Path(storage.root).glob("[wm]*/*/partition_day=2025-01-02/*.parquet")
        )

    stage_status(
        documents(
            make_response(1, at("03:10"), 0), make_response(2, at("03:10", day=1), 5)
        ),
        storage.staged_status,
    )
    load_table(
        storage, select_staged_records(storage.staged_status.read()), STATUS_TABLE
    )
    build_marts(
        storage, Sources(make_info_df(listing(capacity=10)), storage.status.read())
    )
    stage_status(
        documents(make_response(3, at("03:40"), 8, landed_at=at("09:00", day=1))),
        storage.staged_status,
    )
    main(["reconcile", storage.root, "--output", str(tmp_path / "gaps")])
    gaps_df = spark.read.parquet(str(tmp_path / "gaps"))
    assert values(gaps_df, "fetch_date", "staged_rows", "missing_rows") == [
        (at("00:00").date(), 2, 1)
    ]

    files_before = list_second_day_files()
    assert main(["backfill", storage.root, "2024-12-31", "2025-01-01"]) == 0
    assert storage.status.read().count() == 3
    assert values(storage.report.read(), "available_docks", "station_status") == [
        (4, "Normal"),
        (5, "Normal"),
    ]
    assert len(files_before) == 3
    assert list_second_day_files() == files_before


def test_backfill_does_not_advance_high_water_mark(storage):
    polls = [make_poll(at("03:00", day)) for day in range(3)]
    build_fact(storage, status_rows(polls[0]))
    backfill_fact(
        storage,
        status_rows(*polls),
        DateRange(at("00:00", 2).date(), at("00:00", 2).date()),
    )
    assert storage.fact.high_water_mark() == at("03:00")


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        DateRange(at("00:00", 1).date(), at("00:00").date())
