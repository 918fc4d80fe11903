"""Stage landed feed documents: station information is overwritten and status is appended.

A staging table holds both valid and rejected rows, distinguished by ``outcome``. A companion
checkpoint table stores the keys of processed polls. Each run parses every document missing from
the checkpoint, regardless of arrival time. The checkpoint is written last and staging a poll is
idempotent, so a crash between the two writes is safe.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from docklens.operators.grouping import keep_last
from docklens.operators.nested import prune_schema
from docklens.plans.discovery import discover_columns
from docklens.runtime import cached, small_splits
from docklens.sources.documents import GOOD, STAGED, decode_records, open_documents
from docklens.sources.feeds import INFO_FEED, POLL_ORDER, STATUS_FEED, Feed
from docklens.sources.polls import Polls, repartition_documents
from docklens.sources.tables import DailyTable, Table

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """The number of station records staged and the columns added to an existing table."""

    rows_fetched: int
    added_columns: tuple[str, ...] = ()


def stage_info(
    documents: DataFrame, staging: Table, *, discover_keys: bool = True
) -> IngestResult:
    """Replace each system's staged listing with its latest valid one, parsing only unprocessed documents."""
    with _track_unprocessed_polls(documents, staging) as polls:
        if staging.exists() and not polls.days():
            return IngestResult(0)
        return _merge_listings(polls.documents(), staging, discover_keys)


def merge_info(
    documents: DataFrame, staging: Table, *, discover_keys: bool = True
) -> IngestResult:
    """Replace each system's staged records with its latest valid document, unless the staged ones are newer.

    A system with no valid document keeps its records. The merge is idempotent and independent of
    document order. See :func:`stage_status` for ``discover_keys``.
    """
    return _merge_listings(repartition_documents(documents), staging, discover_keys)


def stage_status(
    documents: DataFrame,
    staging: DailyTable,
    *,
    discover_keys: bool = True,
    typed: bool = False,
    load_no: int | None = None,
) -> IngestResult:
    """Append the records of all unstaged documents, each with its poll timestamp.

    Rerunning on the same documents appends nothing. ``discover_keys`` enables schema evolution: a
    new key adds a column that is null in earlier rows, and a key that disappears keeps its column.
    Discovered columns are strings, so no value is lost if its type varies. With ``typed``, the
    feed's known optional keys use their declared types instead, and mismatched values become null.
    ``load_no``, if given, is stored with each row.
    """
    stored = staging.columns()
    with _track_unprocessed_polls(documents, staging) as polls:
        if stored and not polls.days():
            return IngestResult(0)
        unstaged_polls = (
            polls.without(first_row_per_document(staging.read_partitions(polls.days())))
            if stored
            else polls
        )
        parsed_documents = open_documents(unstaged_polls.documents())
        with decoding(
            parsed_documents, STATUS_FEED, stored, discover_keys, typed
        ) as decoded:
            if load_no is not None:
                decoded = decoded.withColumn("load_no", F.lit(load_no))
            write_metrics = staging.append(
                staging.gathered(decoded, unstaged_polls.days()), staged=_staged_count()
            )
    return _build_ingest_result(STATUS_FEED, write_metrics, decoded, stored)


def first_row_per_document(decoded: DataFrame) -> DataFrame:
    """Return the first decoded row of each document."""
    return decoded.filter("list_index IS NULL OR list_index = 0")


@contextmanager
def decoding(
    opened: DataFrame,
    feed: Feed,
    stored: list[str],
    discover_keys: bool = True,
    typed: bool = False,
) -> Iterator[DataFrame]:
    """Yield decoded rows for a table with the ``stored`` columns, parsing each document body only once."""
    core_schema = feed.core_schema()
    if not discover_keys:
        yield decode_records(opened, core_schema)
        return
    # Use small splits: the documents are first read here, and a shuffle map task may buffer every body in its split.
    with small_splits(opened.sparkSession), cached(opened):
        extra_columns = discover_columns(opened, core_schema, stored)
        schema = (
            prune_schema(
                feed.record_schema(), [*core_schema.names, *extra_columns.names]
            )
            if typed
            else core_schema
        )
        yield decode_records(opened, schema, extra_columns)


@contextmanager
def _track_unprocessed_polls(documents: DataFrame, staging: Table) -> Iterator[Polls]:
    """Yield the polls missing from the staging table's checkpoint, and record them if the block succeeds."""
    checkpoint = Table(staging.spark, f"{staging.path}_polls", POLL_ORDER)
    has_valid_checkpoint = staging.exists() and checkpoint.exists()
    polls = (
        Polls(documents).without(checkpoint.read())
        if has_valid_checkpoint
        else Polls(documents)
    )
    yield polls
    if not has_valid_checkpoint:
        checkpoint.replace(polls.keys())
    elif polls.days():
        checkpoint.append(polls.keys())


def _merge_listings(
    documents: DataFrame, staging: Table, discover_keys: bool
) -> IngestResult:
    stored = staging.columns()
    parsed_documents = open_documents(documents).withColumn(
        "unusable_poll", F.when(F.col("verdict") != GOOD, F.col("poll_id"))
    )
    latest_documents = keep_last(
        parsed_documents, ["system_id", "unusable_poll"], POLL_ORDER
    )
    with decoding(latest_documents, INFO_FEED, stored, discover_keys) as listing:
        if stored:
            listing = _select_latest_listings(listing, staging.read())
        return _build_ingest_result(
            INFO_FEED, staging.replace(listing, staged=_staged_count()), listing, stored
        )


def _select_latest_listings(decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the records of each system's latest document, plus the decoded documents that had no records."""
    is_record = F.col("list_index").isNotNull()
    combined = decoded.unionByName(
        stored.filter(is_record).withColumn("_stored", F.lit(True)),
        allowMissingColumns=True,
    )
    system_window = Window.partitionBy(
        "system_id", F.when(~is_record, F.col("poll_id"))
    )
    latest_first = system_window.orderBy(*map(F.desc, (*POLL_ORDER, "_stored")))
    return (
        combined.withColumn("_rank", F.rank().over(latest_first))
        .filter(F.col("_rank") == 1)
        .drop("_rank", "_stored")
    )


def _staged_count() -> Column:
    return F.count_if(F.col("outcome") == STAGED)


def _build_ingest_result(
    feed: Feed, write_metrics: Row, rows: DataFrame, stored: list[str]
) -> IngestResult:
    added_columns = tuple(
        name for name in rows.columns if stored and name not in stored
    )
    _LOG.info(
        "staged %d %s records; new columns: %s",
        write_metrics.staged,
        feed.name,
        ", ".join(added_columns) or "none",
    )
    return IngestResult(write_metrics.staged, added_columns)
