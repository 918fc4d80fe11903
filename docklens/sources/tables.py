"""Parquet tables with support for overwrite, append, upsert and high-water marks.

Each file is sorted by the table's key to enable data skipping with row-group statistics. A
``_table.json`` sidecar file stores the description and current schema. This allows reading a table
when it is empty, or after schema evolution, without opening every file's footer.

Rows are replaced using Spark's dynamic partition overwrite, which swaps folders only after the whole
job succeeds. A failed write therefore preserves the existing rows, and new rows can be derived from
the rows they replace. Concurrent writers are not supported.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from docklens.functions.clock import to_calendar_date, timestamp_ntz_literal
from docklens.functions.columns import quoted
from docklens.operators.grouping import keep_last
from docklens.runtime import reliable_checkpoint, small_splits
from docklens.sources.folders import Folder

_DEFINITION_FILE = "_table.json"
_MERGED_ROW_COUNT_FILE = "_rows_after_merge"

# Maximum number of partitions a task can write to while still producing reasonably sized files.
_SMALL_PARTITION_COUNT = 4

# Hexadecimal keys account for most of a model's size, and the default codec cannot compress them.
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


class Table:
    """A single-partition table that supports full overwrites and appends.

    Writes never shuffle. They return the written row count as ``rows``, along with any
    caller-supplied aggregates, computed without an extra pass over the data.
    """

    _PARTITION_COLUMN = "partition_of"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        order_by: Sequence[str] = (),
        *,
        description: str = "",
        column_descriptions: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.order_by = tuple(order_by)
        self._description = description
        self._column_descriptions = column_descriptions or {}
        self._folder_columns = [self._PARTITION_COLUMN]

    @functools.cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self._folder.has(_DEFINITION_FILE)

    def schema(self) -> StructType:
        """Return the stored schema, with column descriptions as ``comment`` metadata."""
        return StructType.fromJson(self._definition()["schema"])

    def columns(self) -> list[str]:
        """Return the column names, or an empty list if the table does not exist."""
        return self.schema().names if self.exists() else []

    def description(self) -> str:
        """Return the stored table description."""
        return self._definition()["description"]

    def partition(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return F.lit("all")

    def read(self) -> DataFrame:
        """Read all current rows. Columns added after a row was written are null for that row."""
        return self._scan([self.path])

    def stream(self) -> DataFrame:
        """Read the table as a stream. Intended for append-only tables, since rewritten rows are emitted again."""
        schema = self.schema()
        schema_with_partition = StructType(list(schema)).add(
            self._PARTITION_COLUMN, "string"
        )
        df = self.spark.readStream.schema(schema_with_partition).parquet(self.path)
        return df.selectExpr(*map(quoted, schema.names))

    def replace(self, df: DataFrame, **aggregates: Column) -> Row:
        """Overwrite the table's data and schema with ``df``."""
        metrics = self._write(df, "overwrite", aggregates)
        if not metrics.rows:
            # A dynamic overwrite with an empty DataFrame leaves existing partitions in place.
            self._recreate(empty_dataframe(self.spark, df.schema))
        self._define(df.schema)
        return metrics

    def append(self, df: DataFrame, **aggregates: Column) -> Row:
        """Append rows, creating the table or adding new columns as needed."""
        self._widen_for(df.schema)
        return self._write(df, "append", aggregates)

    def _definition(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.path}")
        return json.loads(self._folder.read_text(_DEFINITION_FILE))

    def _define(self, schema: StructType) -> None:
        comments = {
            name: {"comment": text} for name, text in self._column_descriptions.items()
        }
        fields = [
            StructField(field.name, field.dataType, metadata=comments.get(field.name))
            for field in schema
        ]
        definition = {
            "description": self._description,
            "schema": StructType(fields).jsonValue(),
        }
        self._folder.write_text(_DEFINITION_FILE, json.dumps(definition, indent=2))

    def _widen_for(self, incoming_schema: StructType) -> None:
        stored_schema = self.schema() if self.exists() else StructType()
        for field in incoming_schema:
            if (
                field.name in stored_schema.names
                and field.simpleString() != stored_schema[field.name].simpleString()
            ):
                raise TypeError(
                    f"{self.path} stores {stored_schema[field.name].simpleString()}, got {field.simpleString()}"
                )
        if new_fields := [
            field for field in incoming_schema if field.name not in stored_schema.names
        ]:
            self._define(StructType(stored_schema.fields + new_fields))

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = self.schema()
        if not paths:
            return empty_dataframe(self.spark, schema)
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.selectExpr(*map(quoted, schema.names))

    def _write(
        self,
        df: DataFrame,
        mode: str,
        aggregates: Mapping[str, Column],
        overwrite_mode: str = "dynamic",
    ) -> Row:
        observation = Observation()
        metric_exprs = (
            expr.alias(name)
            for name, expr in {"rows": F.count("*"), **aggregates}.items()
        )
        df = df.observe(observation, *metric_exprs).withColumn(
            self._PARTITION_COLUMN, self.partition()
        )
        writer = df.sortWithinPartitions(
            *self._folder_columns, *self.order_by
        ).write.mode(mode)
        writer = writer.options(
            partitionOverwriteMode=overwrite_mode, **_FILE_OPTIONS
        ).partitionBy(*self._folder_columns)
        with small_splits(self.spark):
            writer.parquet(self.path)
        return Row(**observation.get)

    def _recreate(self, df: DataFrame) -> None:
        """Run a static overwrite. This clears the whole folder first, so it must contain only this table."""
        self._require_own_folder()
        self._write(df, "overwrite", {}, "static")

    def _require_own_folder(self) -> None:
        allowed_prefixes = (f"{self._PARTITION_COLUMN}=", "_", ".")
        if unexpected_names := [
            name
            for name in self._folder.names()
            if not name.startswith(allowed_prefixes)
        ]:
            raise FileExistsError(
                f"{self.path} holds {unexpected_names[0]}, which is not part of the table"
            )


class PartitionedTable(Table):
    """A table whose updates rewrite only the affected partitions.

    ``split_by`` lists low-cardinality columns used to subpartition each partition.
    ``computed`` provides expressions for derived columns that are cheaper to recompute than to shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        order_by: Sequence[str],
        *,
        split_by: Sequence[str] = (),
        computed: Mapping[str, Callable[[], Column]] | None = None,
        **options,
    ) -> None:
        super().__init__(spark, path, order_by, **options)
        self._folder_columns += split_by
        self._computed = computed or {}

    def stored_partitions(self) -> list[str]:
        """Return the values of the non-empty partitions by listing the table's folder."""
        prefix = f"{self._PARTITION_COLUMN}="
        return sorted(
            name.removeprefix(prefix)
            for name in self._folder.names()
            if name.startswith(prefix)
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df``."""
        return {
            str(partition)
            for (partition,) in df.select(self.partition()).distinct().collect()
        }

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions without listing files in any other partition."""
        return self._scan_partitions(
            [name for name in self.stored_partitions() if name in partitions]
        )

    def gathered(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Repartition shuffled rows by table partition so that tasks do not write a small file to every partition.

        Returns ``df`` unchanged if it is known to span only a few ``partitions``. Rows read directly
        from a time-ordered table do not need this step either.
        """
        if partitions is not None and len(partitions) <= _SMALL_PARTITION_COUNT:
            return df
        partitioned_df = df.withColumn(self._PARTITION_COLUMN, self.partition())
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
            # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
            partitioned_df = partitioned_df.hint("rebalance", self._PARTITION_COLUMN)
        else:
            # Stateful streams run with AQE disabled, so the rebalance hint would be ignored.
            partitioned_df = partitioned_df.repartitionByRange(
                self._PARTITION_COLUMN, *self.order_by
            )
        computed_columns = {
            name: build_expr() for name, build_expr in self._computed.items()
        }
        return partitioned_df.withColumns(computed_columns).drop(self._PARTITION_COLUMN)

    def replace(self, df: DataFrame, **aggregates: Column) -> Row:
        """Overwrite the table with ``df``. Existing rows are retained until all new rows are written."""
        self._require_own_folder()
        existing_partitions = set(self.stored_partitions())
        partition_aggregates = (
            {"partitions": F.collect_set(self.partition().cast("string"))}
            if existing_partitions
            else {}
        )
        metrics = self._write(df, "overwrite", aggregates | partition_aggregates)
        self._define(df.schema)
        if existing_partitions and not existing_partitions <= set(metrics.partitions):
            # Only a static overwrite drops stale partitions. Checkpoint first, since it deletes the source files.
            self._recreate(
                reliable_checkpoint(self.read_partitions(metrics.partitions))
            )
            self._define(df.schema)
        return metrics

    def replace_partitions(self, df: DataFrame) -> Row:
        """Overwrite only the partitions present in ``df``."""
        self._widen_for(df.schema)
        return self._write(df, "overwrite", {})

    def upsert(self, updates_df: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same key.

        The key must determine the partition. This operation is idempotent.
        """
        affected_partitions = self.partitions_of(updates_df)
        if self.exists():
            if not affected_partitions:
                return
            updates_df = updates_df.unionByName(
                self.read_partitions(affected_partitions).join(
                    updates_df, list(key_columns), "left_anti"
                )
            )
        self.replace_partitions(self.gathered(updates_df, affected_partitions))

    def _scan_partitions(self, partitions: Sequence[str]) -> DataFrame:
        return self._scan(
            [f"{self.path}/{self._PARTITION_COLUMN}={name}" for name in partitions]
        )


class DailyTable(PartitionedTable):
    """A time-series table partitioned by the date of its ``time`` column."""

    _PARTITION_COLUMN = "partition_day"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        order_by: Sequence[str],
        *,
        time: str,
        **options,
    ) -> None:
        super().__init__(spark, path, order_by, **options)
        self.time = time

    def partition(self) -> Column:
        return to_calendar_date(self.time)

    def newest_day(self) -> datetime | None:
        """Return the start of the latest stored day without scanning data, or None for a missing or empty table."""
        days = self.stored_partitions() if self.exists() else []
        return datetime.fromisoformat(days[-1]) if days else None

    def read_from(self, start_time: datetime | None) -> DataFrame:
        """Read rows at or after ``start_time``, pruning earlier partitions. Read all rows if it is None."""
        if start_time is None:
            return self.read()
        days = [
            day
            for day in self.stored_partitions()
            if day >= start_time.date().isoformat()
        ]
        return self._scan_partitions(days).filter(
            F.col(self.time) >= timestamp_ntz_literal(start_time)
        )

    def upsert_from(
        self,
        high_water_mark: datetime,
        updates_df: DataFrame,
        key_columns: Sequence[str],
    ) -> None:
        """Upsert rows at or after the table's high-water mark (see :meth:`upsert`).

        Only rows exactly at the high-water mark can match an existing row, so only those are joined.
        Earlier rows from that day are copied without a shuffle.
        """
        is_at_mark = F.col(self.time) == timestamp_ntz_literal(high_water_mark)
        existing_df = self.read_partitions([high_water_mark.date().isoformat()])
        unchanged_df = existing_df.filter(is_at_mark).join(
            updates_df.filter(is_at_mark), list(key_columns), "left_anti"
        )
        self.replace_partitions(
            updates_df.unionByName(unchanged_df).unionByName(
                existing_df.filter(~is_at_mark)
            )
        )

    def high_water_mark(self) -> datetime | None:
        """Return the maximum timestamp in the latest partition, or None for a missing or empty table."""
        latest_day = self.newest_day()
        return (
            None
            if latest_day is None
            else self.read_from(latest_day).agg(F.max(self.time)).first()[0]
        )


class VersionedTable(Table):
    """A merge-on-read table that returns the row with the highest ``version`` for each sort key.

    Updates are appended, and the table is compacted only once its row count has doubled. The cost of
    a small batch therefore scales with the batch size rather than the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        order_by: Sequence[str],
        *,
        version: str,
        **options,
    ) -> None:
        super().__init__(spark, path, order_by, **options)
        self._version = version

    def read(self) -> DataFrame:
        return keep_last(super().read(), self.order_by, [self._version])

    def upsert(self, updates_df: DataFrame) -> None:
        """Append new row versions, compacting the table when needed. This operation is idempotent."""
        is_first_write = not self.exists()
        row_count = self.append(updates_df).rows
        if not is_first_write:
            compacted_row_count = (
                int(self._folder.read_text(_MERGED_ROW_COUNT_FILE))
                if self._folder.has(_MERGED_ROW_COUNT_FILE)
                else 0
            )
            if super().read().count() < 2 * compacted_row_count:
                return
            row_count = self.replace(self.read()).rows
        self._folder.write_text(_MERGED_ROW_COUNT_FILE, str(row_count))
