"""Small general-purpose column helpers."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Placeholder string that upstream Python tools write for missing values.
MISSING_TEXT = "None"


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats dots and special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with a logical OR."""
    return functools.reduce(operator.or_, conditions, F.lit(False))


def blank_if_missing(name: str) -> Column:
    """Replace nulls and the exact string ``None`` with an empty string."""
    return F.expr(f"if({quoted(name)} != '{MISSING_TEXT}', {quoted(name)}, '')")


def clamp(col: ColumnOrName, lower: Column | float, upper: Column | float) -> Column:
    """Clamp values to ``[lower, upper]``, preserving nulls."""
    col = as_column(col)
    return F.when(col < lower, lower).when(col > upper, upper).otherwise(col)


def sum_or_zero(col: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(col), F.lit(0))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )
