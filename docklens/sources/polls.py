"""Select the landed documents to process using only their key columns, to avoid shuffling response bodies."""

from __future__ import annotations

import functools
import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from docklens.functions.clock import to_calendar_date, timestamp_ntz_literal
from docklens.runtime import small_splits, spread
from docklens.session import BROADCAST_BYTES, Limit
from docklens.sources.feeds import POLL_ORDER

# Estimated broadcast size of one poll key.
_KEY_BYTES = 48

# Target response body bytes per task. Bodies compress so well that file size is a poor estimate.
BODY_BYTES = Limit("spark.docklens.bodyBytes", 32 << 20)


def repartition_documents(
    documents_df: DataFrame, scan_df: DataFrame | None = None
) -> DataFrame:
    """Repartition like :func:`docklens.runtime.spread`, with a minimum partition count based on total body size."""
    num_partitions = _estimate_partition_count(documents_df)
    if num_partitions <= 1:
        return spread(documents_df, "poll_id", scan=scan_df)
    return documents_df.repartition(
        max(num_partitions, documents_df.sparkSession.sparkContext.defaultParallelism),
        "poll_id",
    )


def _estimate_partition_count(documents_df: DataFrame) -> int:
    with small_splits(documents_df.sparkSession):
        total_bytes = documents_df.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    return math.ceil(total_bytes / BODY_BYTES.of(documents_df.sparkSession))


def _shuffle_join_keys(documents_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter documents by a distinct key set too large to broadcast, joining and repartitioning in one shuffle."""
    num_partitions = max(
        _estimate_partition_count(documents_df),
        documents_df.sparkSession.sparkContext.defaultParallelism,
    )
    documents_df, keys_df = (
        df.repartition(num_partitions, *POLL_ORDER) for df in (documents_df, keys_df)
    )
    # Spark would push a semi join below the repartition, and a sort-merge join would sort the bodies.
    return documents_df.join(keys_df.hint("shuffle_hash"), list(POLL_ORDER))


class Polls:
    """A selection of polls from a DataFrame of documents. Defaults to all polls."""

    def __init__(self, documents_df: DataFrame, keys: DataFrame | None = None) -> None:
        self._documents = documents_df
        if keys is None:
            keys = documents_df.groupBy(*POLL_ORDER).agg(
                F.count("*").alias("copies"), F.min("landed_at").alias("landed_at")
            )
        self._keys = keys

    def without(self, processed_df: DataFrame) -> Polls:
        """Return the polls that are not in ``processed_df``, regardless of when they landed."""
        return Polls(
            self._documents,
            self._keys.join(
                processed_df.select(*POLL_ORDER), list(POLL_ORDER), "left_anti"
            ),
        )

    def keys(self) -> DataFrame:
        """Return the key columns of each poll."""
        return self._keys.select(*POLL_ORDER)

    def days(self) -> set[str]:
        """Return the distinct fetch dates of the polls."""
        return {str(row.day) for row in self._by_day}

    def documents(self) -> DataFrame:
        """Return one document per poll, repartitioned by size. Deduplication only runs on redelivered polls."""
        if not self._by_day:
            return self._documents.limit(0)
        # No selected poll landed earlier, so this filter only serves to skip old files in the scan.
        landed_df = self._documents.filter(
            F.col("landed_at")
            >= timestamp_ntz_literal(min(row.first_landed for row in self._by_day))
        )

        def filter_by_delivery_count(
            count_condition: str, poll_count: int
        ) -> DataFrame:
            keys_df = self._keys.filter(f"copies {count_condition}").select(*POLL_ORDER)
            if poll_count * _KEY_BYTES > BROADCAST_BYTES.of(landed_df.sparkSession):
                return _shuffle_join_keys(landed_df, keys_df)
            return repartition_documents(
                landed_df.join(F.broadcast(keys_df), list(POLL_ORDER), "left_semi"),
                landed_df,
            )

        redelivered_count = sum(row.copied for row in self._by_day)
        single_delivery_df = filter_by_delivery_count(
            "= 1", sum(row.polls for row in self._by_day) - redelivered_count
        )
        if not redelivered_count:
            return single_delivery_df
        return single_delivery_df.unionByName(
            filter_by_delivery_count("> 1", redelivered_count).dropDuplicates(
                list(POLL_ORDER)
            )
        )

    @functools.cached_property
    def _by_day(self) -> list[Row]:
        grouped_by_day = self._keys.groupBy(to_calendar_date("fetched_at").alias("day"))
        redelivered_count = F.count_if(F.col("copies") > 1)
        return grouped_by_day.agg(
            F.count("*").alias("polls"),
            redelivered_count.alias("copied"),
            F.min("landed_at").alias("first_landed"),
        ).collect()
