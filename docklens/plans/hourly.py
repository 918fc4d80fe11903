"""Hourly pipeline that turns landed documents into a validated station report.

Each step determines its pending work from its own target table, so the same call handles an
initial run, an incremental run and a restart after a crash.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklens.functions.clock import timestamp_ntz_literal
from docklens.plans.gate import GateReport, check_stored_models
from docklens.plans.ingest import IngestResult, stage_info, stage_status
from docklens.plans.loads import LoadResult, load_table
from docklens.plans.marts import ReprocessMode, Sources, build_marts
from docklens.plans.storage import INFO_TABLE, STATUS_TABLE, Storage
from docklens.runtime import run_concurrently
from docklens.sources.documents import select_staged_records
from docklens.sources.feeds import INFO_FEED, STATUS_FEED, Feed, read_landing_feed


class Step(StrEnum):
    """Pipeline steps after which a run can be stopped."""

    STAGING = "staging"
    WAREHOUSE = "warehouse"


@dataclass
class RunReport:
    """Ingest, load and quality check results of a run. Steps that did not run are None."""

    info_fetched: IngestResult
    status_fetched: IngestResult
    info_loaded: LoadResult | None = None
    status_loaded: LoadResult | None = None
    gate: GateReport | None = None


def run_hourly(
    spark: SparkSession,
    landing_dir: str,
    storage_root: str,
    *,
    landed_until: datetime | None = None,
    discover_keys: bool = True,
    reprocess: ReprocessMode = ReprocessMode.AFTER_MARK,
    stop_after: Step | None = None,
) -> RunReport:
    """Stage both feeds, load the warehouse, build the models and run the quality checks.

    ``landed_until`` excludes documents that arrived later, so past runs can be replayed. With
    ``discover_keys`` (the default), every undeclared key becomes a string column in staging and
    the warehouse.

    Raises :class:`docklens.plans.gate.QualityGateError` if a model fails an assertion.
    """
    storage = Storage(spark, storage_root)

    def read_landed_documents(feed: Feed) -> DataFrame:
        documents = read_landing_feed(spark, landing_dir, feed)
        return (
            documents
            if landed_until is None
            else documents.filter(
                F.col("landed_at") <= timestamp_ntz_literal(landed_until)
            )
        )

    run_report = RunReport(
        *run_concurrently(
            spark,
            lambda: stage_info(
                read_landed_documents(INFO_FEED),
                storage.staged_info,
                discover_keys=discover_keys,
            ),
            lambda: stage_status(
                read_landed_documents(STATUS_FEED),
                storage.staged_status,
                discover_keys=discover_keys,
            ),
        )
    )
    if stop_after is Step.STAGING:
        return run_report

    staged_info = select_staged_records(storage.staged_info.read())
    staged_status = select_staged_records(
        storage.staged_status.read_from(storage.status.newest_day())
    )
    run_report.info_loaded, run_report.status_loaded = run_concurrently(
        spark,
        lambda: load_table(storage, staged_info, INFO_TABLE),
        lambda: load_table(storage, staged_status, STATUS_TABLE),
    )
    if stop_after is Step.WAREHOUSE:
        return run_report

    # A feed that has never delivered data has no warehouse table, so the models get an empty input.
    sources = Sources(
        storage.info.read() if storage.info.exists() else staged_info,
        (
            storage.status.read_from(storage.fact.newest_day())
            if storage.status.exists()
            else staged_status
        ),
    )
    build_marts(storage, sources, reprocess=reprocess)
    run_report.gate = check_stored_models(storage)
    run_report.gate.raise_if_failed()
    return run_report
