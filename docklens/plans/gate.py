"""Data quality gate: a build passes only if all model assertions pass."""

from __future__ import annotations

import functools
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklens.operators.assertions import count_failures
from docklens.plans.catalog import Model
from docklens.plans.storage import Storage
from docklens.runtime import run_concurrently, create_small_dataframe


class AssertionResult(NamedTuple):
    """The outcome of one assertion."""

    model: str
    column_name: str
    assertion: str
    rows_checked: int
    failures: int


class QualityGateError(Exception):
    """Raised when a build fails at least one assertion; ``failed`` holds those results with their failure counts."""

    def __init__(self, failed: list[AssertionResult]) -> None:
        self.failed = failed
        messages = (
            f"{result.assertion} on {result.model}.{result.column_name}: {result.failures} failing"
            for result in failed
        )
        super().__init__("; ".join(messages))


@dataclass(frozen=True)
class GateReport:
    """The results of all assertions for a build."""

    results: tuple[AssertionResult, ...]

    @property
    def passed(self) -> bool:
        """Whether every assertion passed."""
        return not any(result.failures for result in self.results)

    def raise_if_failed(self) -> None:
        """Raise :class:`QualityGateError` if any assertion failed."""
        if not self.passed:
            raise QualityGateError(
                [result for result in self.results if result.failures]
            )


def check_models(build: Mapping[Model, DataFrame]) -> GateReport:
    """Check the given models concurrently, evaluating every assertion even if some fail."""

    def check_model(model: Model) -> list[AssertionResult]:
        return [
            AssertionResult(model.name, *row)
            for row in count_failures(build[model], model.assertions).collect()
        ]

    spark = next(iter(build.values())).sparkSession
    results_by_model = run_concurrently(
        spark, *(functools.partial(check_model, model) for model in build)
    )
    return GateReport(
        tuple(result for results in results_by_model for result in results)
    )


def check_stored_models(storage: Storage) -> GateReport:
    """Check every stored row of every model. Rows that passed before are rechecked, since tables can be corrupted later."""
    return check_models(
        {model: table.read() for model, table in storage.models.items()}
    )


def build_gate_log(
    spark: SparkSession, reports: Mapping[int | str, GateReport], key_column_ddl: str
) -> DataFrame:
    """Return one row per assertion result in ``reports``, with the report's key in a first column defined by ``key_column_ddl``."""
    return create_small_dataframe(
        spark,
        [
            (key, *result, report.passed)
            for key, report in reports.items()
            for result in report.results
        ],
        f"{key_column_ddl}, model string, column_name string, assertion string, rows_checked bigint, failures bigint, "
        "gate_passed boolean",
    )
