"""Backfill a date range to recover rows the high-water marks missed, at a fraction of the cost of a full refresh.

Only days up to a table's latest partition are rebuilt. Writing later days would advance its high-water
mark past rows that no incremental run has processed yet.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.functions.clock import timestamp_ntz_literal
from docklens.operators.normalize import normalize_text, normalize_types
from docklens.plans.catalog import FACT, REPORT
from docklens.plans.gate import GateReport, check_models
from docklens.plans.marts import report_rows
from docklens.plans.models import build_hourly_fact
from docklens.plans.storage import Storage
from docklens.sources.documents import select_staged_records
from docklens.sources.tables import DailyTable


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before it starts on {self.first}"
            )

    def partitions(self) -> list[str]:
        """Return the dates as partition values of a daily table."""
        return [
            str(self.first + timedelta(days=offset))
            for offset in range((self.last - self.first).days + 1)
        ]

    def rows_for(self, target: DailyTable, df: DataFrame, time_col: str) -> DataFrame:
        """Filter ``df`` to this date range, capped at the target table's latest day."""
        latest_day = target.newest_day()
        if latest_day is None:
            return df.limit(0)
        end_date_exclusive = min(self.last, latest_day.date()) + timedelta(days=1)
        start, end = (
            timestamp_ntz_literal(datetime.combine(day, time()))
            for day in (self.first, end_date_exclusive)
        )
        return df.filter((F.col(time_col) >= start) & (F.col(time_col) < end))


def backfill(storage: Storage, date_range: DateRange) -> GateReport:
    """Rebuild and validate a date range of the warehouse and models from all staged rows, including late arrivals.

    Rebuilt report rows use the current station listing. The backfill is idempotent and safe to rerun after a crash.
    """
    partitions = date_range.partitions()
    staged_df = normalize_text(
        normalize_types(
            select_staged_records(storage.staged_status.read_partitions(partitions))
        )
    )
    storage.status.replace_partitions(
        date_range.rows_for(storage.status, staged_df, "fetched_at")
    )
    backfill_fact(storage, storage.status.read_partitions(partitions), date_range)
    fact_df = storage.fact.read_partitions(partitions)
    storage.report.replace_partitions(
        report_rows(storage, date_range.rows_for(storage.report, fact_df, "hour_ts"))
    )
    return check_models(
        {FACT: fact_df, REPORT: storage.report.read_partitions(partitions)}
    )


def backfill_fact(
    storage: Storage, status_df: DataFrame, date_range: DateRange
) -> None:
    """Recompute the fact partitions in ``date_range`` from all their status rows, leaving other partitions untouched."""
    hourly_df = build_hourly_fact(
        date_range.rows_for(storage.fact, status_df, "fetched_at"), by_day=True
    )
    storage.fact.replace_partitions(hourly_df)
