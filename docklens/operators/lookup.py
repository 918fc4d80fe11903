"""Skew-resistant left join against a lookup table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.operators.skew import MAX_HOT_KEYS, find_hot_keys, fits_broadcast
from docklens.runtime import reliable_checkpoint

# Each unsalted key, and each salt bucket of a hot key, holds at most 1 / MAX_HOT_KEYS of the rows.
_NUM_SALT_BUCKETS = MAX_HOT_KEYS


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_by: str,
    after_shuffle: Callable[[DataFrame], DataFrame] = lambda joined: joined,
) -> DataFrame:
    """Left join a lookup table that is unique on ``join_key``; unmatched rows get nulls.

    A small lookup is broadcast to avoid shuffling ``df``. Otherwise both sides are shuffled, with
    hot keys salted by ``salt_by`` and their lookup rows replicated for each salt bucket.
    ``after_shuffle`` can then restore any ordering that the caller relies on.
    """
    lookup = reliable_checkpoint(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), join_key, "left")

    num_salts = F.when(
        F.col(join_key).isin(find_hot_keys(df, join_key)), _NUM_SALT_BUCKETS
    ).otherwise(1)
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_by), num_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return after_shuffle(
        salted.join(replicated.hint("merge"), [join_key, "_salt"], "left").drop("_salt")
    )
