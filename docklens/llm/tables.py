"""Corpus tables in a data directory, each stored as a Parquet file or directory named ``<table>.parquet``.

| Table | Columns |
|---|---|
| ``documents`` | ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars`` |
| ``labels`` | ``doc_id``, ``quality`` (1 for good, 0 for bad), for a subset of the documents |
| ``benchmark`` | ``item_id``, ``text`` of the evaluation items that must be excluded from training data |
| ``pages`` | ``page_id``, ``url``, ``html`` |
| ``conversations`` | ``conv_id``, ``turn``, ``role``, ``text`` |
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a full table, including any columns beyond the documented schema."""
    return spark.read.parquet(table_path(data_dir, table))
