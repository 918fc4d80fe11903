"""Shared DataFrame helpers for the corpus operators: Arrow UDFs, materialization and size-aware joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from docklens.functions.columns import ColumnOrName
from docklens.operators.skew import MAX_HOT_KEYS, find_hot_keys, fits_broadcast
from docklens.runtime import new_workspace

Materializer = Callable[[DataFrame], DataFrame]

# Kernels allocate arrays many times larger than their input text, so keep Arrow batches small.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# An unsalted key holds at most 1 / _NUM_SALTS of the rows, as does each salt bucket of a hot key.
_NUM_SALTS = MAX_HOT_KEYS


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a key that distinguishes documents with duplicate or null ids and sorts by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def add_arrow_columns(
    rows: DataFrame,
    kernel: Callable[..., Sequence],
    schema_ddl: str,
    *input_cols: ColumnOrName,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` without a shuffle. Only ``input_cols`` are serialized to Python.

    ``kernel`` takes one Arrow array per input column and returns one array or list per output column.
    This lowers the session's Arrow batch size to 1 MiB unless it is already configured.
    """
    conf = rows.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def apply_kernel(*arrays: pa.Array) -> pa.Array:
        results = [
            pa.array(values, field.type)
            for values, field in zip(kernel(*arrays), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(results, fields=fields)

    # Wrap the UDF in explode so it is evaluated once, however many filters and projections reference its result.
    struct_col = unique_column_name(rows, "added")
    return _flatten_struct(
        rows.withColumn(
            struct_col,
            F.explode_outer(F.array(F.arrow_udf(apply_kernel, schema)(*input_cols))),
        ),
        struct_col,
    )


def attach(
    rows: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    how: str = "left",
    salt_by: str | None = None,
) -> DataFrame:
    """Join a materialized lookup table whose first column is a unique, non-null key matching ``join_key``.

    The lookup table is broadcast if it is small enough, which avoids shuffling the text in ``rows``.
    Otherwise both sides are shuffled. If the key may be skewed, set ``salt_by`` to a column that varies
    within a key: hot keys are then salted to spread their rows across tasks.
    """
    key_col = unique_column_name(rows, "match")
    struct_col = unique_column_name(rows, "added")
    packed_df = lookup_df.select(
        F.col(lookup_df.columns[0]).alias(key_col),
        F.struct(*lookup_df.columns[1:]).alias(struct_col),
    )
    condition = join_key == F.col(key_col)
    salt_col = unique_column_name(rows, "salt")
    if fits_broadcast(lookup_df):
        packed_df = F.broadcast(packed_df)
    elif salt_by is not None:
        key_hash = F.xxhash64(join_key.cast(packed_df.schema[key_col].dataType))
        hot_keys = find_hot_keys(rows.select(key_hash.alias("key_hash")), "key_hash")
        num_left_salts, num_right_salts = (
            F.when(hash_expr.isin(hot_keys), _NUM_SALTS).otherwise(1)
            for hash_expr in (key_hash, F.xxhash64(key_col))
        )
        packed_df = packed_df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), num_right_salts - 1))
        ).hint("merge")
        condition &= F.pmod(F.hash(salt_by), num_left_salts) == F.col(salt_col)
    return _flatten_struct(
        rows.join(packed_df, condition, how).drop(key_col, salt_col), struct_col
    )


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet, by default in the shared workspace, and clean up its shuffle files."""
    spark = rows.sparkSession
    path = path or new_workspace(spark, "corpus")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate tables in a temporary directory, deleted on exit."""
    scratch_dir = new_workspace(spark, "interim")
    table_ids = count()
    try:
        yield lambda rows: store(rows, f"{scratch_dir}/{next(table_ids)}")
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(
            path, True
        )


def _flatten_struct(rows: DataFrame, struct_col: str) -> DataFrame:
    return (
        rows.drop(*rows.schema[struct_col].dataType.names)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )
