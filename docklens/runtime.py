"""Spark runtime helpers for shared scratch space, checkpointing and concurrent jobs."""

from __future__ import annotations

import functools
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import docklens
from docklens.session import SPLIT_BYTES, is_local_master

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# Per session: the reference count of active small_splits blocks and the ExitStack that restores the setting.
_split_size_overrides: dict[Any, tuple[int, ExitStack]] = {}
_split_size_lock = threading.Lock()

# Pickle the few Python functions that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(docklens)


def shared_folder(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss.

    On a cluster it must be set in ``spark.checkpoint.dir``. Only a local-mode session falls back
    to a temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_master(spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_temp_dir().name


@functools.cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="docklens-", ignore_cleanup_errors=True)


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Cap input splits at ``SPLIT_BYTES`` for scans started in the block. Blocks may overlap across threads."""
    jvm_session = spark._jsparkSession
    with _split_size_lock:
        ref_count, exit_stack = _split_size_overrides.get(jvm_session, (0, ExitStack()))
        if not ref_count:
            number, unit = re.match(
                r"\s*(\d+)([kmgtp]?)", spark.conf.get(_MAX_PARTITION_BYTES_KEY).lower()
            ).groups()
            split_bytes = min(
                int(number) << 10 * "bkmgtp".index(unit or "b"), SPLIT_BYTES.of(spark)
            )
            exit_stack.enter_context(
                configured(spark, {_MAX_PARTITION_BYTES_KEY: str(split_bytes)})
            )
        _split_size_overrides[jvm_session] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _split_size_lock:
            ref_count, exit_stack = _split_size_overrides.pop(jvm_session)
            if ref_count > 1:
                _split_size_overrides[jvm_session] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


def spread(rows: DataFrame, *keys: str, scan: DataFrame | None = None) -> DataFrame:
    """Repartition ``rows`` to the default parallelism if its source ``scan`` (default: itself) has fewer partitions."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (rows if scan is None else scan).rdd.getNumPartitions()
    return (
        rows.repartition(parallelism, *keys) if num_partitions < parallelism else rows
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows held on the driver, such as load counters."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
