"""Detect hot keys and measure broadcast sizes in order to choose an execution strategy.

These measurements affect only how rows are distributed, never the query result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklens.runtime import reliable_checkpoint
from docklens.session import BROADCAST_BYTES, ROWS_PER_TASK

MAX_HOT_KEYS = 1_000

# Row counts per key are estimated from a sample in which a key at the limit is expected this many times.
# The margin is four standard errors, so a key above the limit is practically never missed.
_SAMPLE_HITS_AT_LIMIT = 400
_SAMPLING_MARGIN = 0.2

_NUM_HASH_BUCKETS = 1 << 30


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of ``key`` estimated to exceed the per-task row limit, up to the ``MAX_HOT_KEYS`` largest."""
    rows_per_task = ROWS_PER_TASK.of(df.sparkSession)
    sample_fraction = min(_SAMPLE_HITS_AT_LIMIT / rows_per_task, 1.0)
    key_counts_df = (
        df.select(key)
        .dropna()
        .sample(fraction=sample_fraction, seed=0)
        .groupBy(key)
        .agg(F.count("*").alias("_hits"))
    )
    hot_key_rows = (
        key_counts_df.filter(
            F.col("_hits") > (1 - _SAMPLING_MARGIN) * sample_fraction * rows_per_task
        )
        .orderBy(F.desc("_hits"))
        .take(MAX_HOT_KEYS)
    )
    return [row[key] for row in hot_key_rows]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the size of ``df``, serialized as JSON, is within the session's broadcast limit."""
    return broadcast_fraction(df) == 1


def broadcast_fraction(df: DataFrame) -> float:
    """Return the fraction of ``df``, from 0 to 1, that fits within the session's broadcast limit."""
    size_bytes = df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    limit_bytes = BROADCAST_BYTES.of(df.sparkSession)
    return (
        1.0 if size_bytes <= limit_bytes else max(limit_bytes, 0) / max(size_bytes, 1)
    )


def in_hash_sample(key: str, fraction: float) -> Column:
    """Return a non-null predicate that selects about ``fraction`` of a key's values, consistently across tables."""
    return (
        F.pmod(F.xxhash64(key), F.lit(_NUM_HASH_BUCKETS)) < fraction * _NUM_HASH_BUCKETS
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so it is computed once, and add a broadcast hint if it fits the limit."""
    df = reliable_checkpoint(df)
    return F.broadcast(df) if fits_broadcast(df) else df
