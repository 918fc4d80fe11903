"""Declarative data quality assertions."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, ClassVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklens.functions.columns import any_of
from docklens.operators.skew import broadcast_if_small
from docklens.runtime import reliable_checkpoint, small_splits


@dataclass(frozen=True)
class NotNull:
    """Assert that the column contains no nulls."""

    column: str
    name: ClassVar[str] = "not_null"

    def fails(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues:
    """Assert that every non-null value in the column is one of ``values``."""

    column: str
    values: tuple[Any, ...]
    name: ClassVar[str] = "accepted_values"

    def fails(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Unique:
    """Assert that the column's non-null values are unique."""

    column: str
    name: ClassVar[str] = "unique"


RowAssertion = NotNull | AcceptedValues
Assertion = RowAssertion | Unique


class InvalidSourceError(ValueError):
    """Raised when a source is missing required columns or has null keys."""


def require_columns(rows: DataFrame, required: Collection[str]) -> None:
    """Raise ``InvalidSourceError`` if ``rows`` is missing any required column."""
    if missing := sorted(set(required) - set(rows.columns)):
        raise InvalidSourceError(f"missing columns: {', '.join(missing)}")


@contextmanager
def requiring_values(rows: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Yield ``rows`` with a check that fails jobs in the ``with`` block if a key is null.

    The check runs as part of the job, so it needs no extra scan, and a write that it aborts
    commits nothing. The failure is re-raised as ``InvalidSourceError``.
    """
    message = f"a row has a null in {', '.join(keys)}"
    try:
        yield rows.withColumns(
            {key: F.coalesce(key, F.raise_error(message)) for key in keys}
        )
    except (PySparkException, Py4JJavaError) as error:
        if message in str(error):
            raise InvalidSourceError(message) from error
        raise


def find_failing_rows(rows: DataFrame, assertions: Sequence[RowAssertion]) -> DataFrame:
    """Return each row once per failed assertion, with the assertion's ``column_name``."""
    failed_cols = F.array_compact(
        F.array(*(F.when(check.fails(), check.column) for check in assertions))
    )
    return rows.filter(any_of(check.fails() for check in assertions)).withColumn(
        "column_name", F.explode(failed_cols)
    )


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``occurrences`` count, ignoring keys that contain a null."""
    non_null = rows.filter(~any_of(F.col(name).isNull() for name in keys))
    return (
        non_null.groupBy(*keys)
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def count_failures(rows: DataFrame, assertions: Sequence[Assertion]) -> DataFrame:
    """Return one row per assertion with ``column_name``, ``assertion``, ``rows_checked`` and ``failures``.

    ``failures`` counts failing rows, or distinct duplicated values for uniqueness. Each uniqueness
    assertion is evaluated eagerly; all others share a single table scan.
    """
    results = [
        F.struct(
            F.lit(check.column).alias("column_name"),
            F.lit(check.name).alias("assertion"),
            F.count("*").alias("rows_checked"),
            _failure_count_expr(rows, check).cast("bigint").alias("failures"),
        )
        for check in sorted(assertions, key=lambda check: isinstance(check, Unique))
    ]
    return rows.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _failure_count_expr(rows: DataFrame, check: Assertion) -> Column:
    return (
        F.lit(_count_duplicate_values(rows, check.column))
        if isinstance(check, Unique)
        else F.count_if(check.fails())
    )


def _count_duplicate_values(rows: DataFrame, column: str) -> int:
    """Count duplicated values. Hashes are shuffled first, and only values that share a hash are compared in full."""
    hashed = rows.select(
        F.col(column).alias("value"), F.xxhash64(column).alias("hash")
    ).filter("value IS NOT NULL")
    with small_splits(rows.sparkSession):
        duplicate_hashes = reliable_checkpoint(
            find_duplicate_keys(hashed, ["hash"]).select("hash")
        )
    if duplicate_hashes.isEmpty():
        return 0
    return find_duplicate_keys(
        hashed.join(broadcast_if_small(duplicate_hashes), "hash", "left_semi"),
        ["value"],
    ).count()
