"""Replay a fully loaded table as a series of scheduled incremental runs.

Incremental jobs only show their behaviour over several runs. The named queries therefore run them
on the schedule below, with each run reading only the rows that had arrived by its cutoff.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.functions.clock import timestamp_ntz_literal
from docklens.plans.backfill import DateRange

# Staging cutoff for each replayed run; None marks a final run that reads all rows.
STAGING_RUN_CUTOFFS = (
    datetime(2025, 6, 16, 8, 30),
    datetime(2025, 6, 20, 17, 30),
    None,
)

# Rows can arrive up to three days late, so the first replayed run leaves these days incomplete.
FIRST_RUN_LATE_DAYS = DateRange(date(2025, 6, 13), date(2025, 6, 16))

# Cutoff for the first of two replayed runs over the landing directory.
FIRST_LANDING_CUTOFF = datetime(2025, 6, 24, 8, 30)


def replay_staging_runs(status: DataFrame) -> Iterator[DataFrame]:
    """Yield a snapshot of the staged status rows as of each replayed run's cutoff."""
    for cutoff in STAGING_RUN_CUTOFFS:
        yield (
            status
            if cutoff is None
            else status.filter(F.col("staged_at") <= timestamp_ntz_literal(cutoff))
        )
