"""Load staging tables into the warehouse, in full or incrementally from a high-water mark.

Every load skips the write when its source is empty, so a feed outage cannot wipe a table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.functions.clock import timestamp_ntz_literal
from docklens.operators.assertions import require_columns, requiring_values
from docklens.operators.normalize import normalize_text, normalize_types
from docklens.plans.storage import INFO_TABLE, STATUS_TABLE, Storage
from docklens.sources.feeds import INFO_FEED, STATUS_FEED
from docklens.sources.tables import DailyTable, Table

_LOG = logging.getLogger(__name__)


class WriteMode(StrEnum):
    """Whether a generic load overwrites the target or appends to it."""

    REPLACE = "replace"
    APPEND = "append"


@dataclass(frozen=True)
class LoadResult:
    """Result of one load. For incremental loads, the high-water marks are the target's maximum timestamp."""

    loader: str
    rows_loaded: int = 0
    source_was_empty: bool = False
    mark_before: datetime | None = None
    mark_after: datetime | None = None

    @property
    def outcome(self) -> str:
        """The load status: ``loaded``, ``nothing_new`` or ``empty_source``."""
        if self.source_was_empty:
            return "empty_source"
        return "loaded" if self.rows_loaded else "nothing_new"


def load_table(
    storage: Storage,
    source: DataFrame,
    target_name: str,
    mode: WriteMode | str = WriteMode.REPLACE,
) -> LoadResult:
    """Load a source into the named warehouse table. The name is case-insensitive.

    The information table always gets a full refresh and the status table an incremental load.
    ``mode`` applies to all other targets.
    """
    table_name = target_name.lower()
    if table_name == INFO_TABLE:
        result = load_full(source, storage.info)
    elif table_name == STATUS_TABLE:
        result = load_incremental(source, storage.status)
    else:
        result = load_generic(
            source, storage.table("warehouse", table_name), WriteMode(mode)
        )
    _LOG.info(
        "%s load of %s: %s, %d rows",
        result.loader,
        table_name,
        result.outcome,
        result.rows_loaded,
    )
    return result


def load_full(listings: DataFrame, target: Table) -> LoadResult:
    """Overwrite the information table with the source's current rows and schema."""
    if listings.isEmpty():
        return LoadResult("full", source_was_empty=True)
    require_columns(listings, INFO_FEED.required_keys)
    with requiring_values(normalize_types(listings), target.order_by) as validated:
        return LoadResult("full", target.replace(normalize_text(validated)).rows)


def load_incremental(status: DataFrame, target: DailyTable) -> LoadResult:
    """Append the status rows that are strictly newer than the target's high-water mark.

    The mark is pushed down to the source scan as a literal, and rows are copied without a shuffle.
    Late-arriving rows with older timestamps are never loaded; use
    :func:`docklens.quality.audits.reconcile` to see what was missed.
    """
    high_water_mark = target.high_water_mark()
    if status.isEmpty():
        return LoadResult(
            "incremental",
            source_was_empty=True,
            mark_before=high_water_mark,
            mark_after=high_water_mark,
        )
    require_columns(status, (*STATUS_FEED.required_keys, target.time))
    status = normalize_types(status)
    if high_water_mark is not None:
        status = status.filter(
            (F.col(target.time) > timestamp_ntz_literal(high_water_mark))
            | F.col(target.time).isNull()
        )
    with requiring_values(status, target.order_by) as validated:
        metrics = target.append(normalize_text(validated), newest=F.max(target.time))
    return LoadResult(
        "incremental",
        metrics.rows,
        mark_before=high_water_mark,
        mark_after=metrics.newest or high_water_mark,
    )


def load_generic(source: DataFrame, target: Table, mode: WriteMode) -> LoadResult:
    """Copy the source to the target without transformation."""
    if source.isEmpty():
        return LoadResult("generic", source_was_empty=True)
    write = target.replace if mode is WriteMode.REPLACE else target.append
    return LoadResult("generic", write(source).rows)
