"""Decode landed feed documents into flat station records, entirely inside the JVM.

Decoding has two steps to isolate malformed data. The first validates the whole body and splits its
station list into one JSON string per record. The second parses each record against the declared
schema, where a value of the wrong JSON type becomes null without affecting other fields. Records
with undeclared keys are also flattened into their leaf paths.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from docklens.functions.json_leaves import has_only_keys, get_leaf_text, flatten_json
from docklens.functions.json_text import reformat_json
from docklens.functions.json_values import parse_fields, parse_strict, variant_to_string
from docklens.operators.nested import FieldPath, get_nested_field, leaves

# Document validation results, in the order they are checked.
NO_RESPONSE = "no_response"
HTTP_ERROR = "http_error"
MALFORMED = "malformed"
EMPTY_LIST = "empty_list"
GOOD = "good"

# Outcomes of a decoded row, and the rejection reason for a record in a valid document.
STAGED = "staged"
REJECTED = "set_aside"
NO_STATION_ID = "no_station_id"

_MIN_HTTP_ERROR_STATUS = 400
_DOCUMENT_TYPE = "struct<data: struct<stations: array<string>>>"
_REJECTION_COLUMNS = ("reason", "content")
_LINEAGE_COLUMNS = ("system_id", "poll_id", "list_index", "fetched_at", "landed_at")

# Stores the paths that have no dedicated column, as one JSON object with string values.
OVERFLOW_COLUMN = "other_keys"

# Metadata columns added by the jobs; no feed key can be stored under these names.
RESERVED_COLUMNS = (
    *_LINEAGE_COLUMNS,
    *_REJECTION_COLUMNS,
    *(
        "outcome",
        "load_no",
        "record_id",
        "staged_at",
        "merged_rows",
        "partition_of",
        "partition_day",
        OVERFLOW_COLUMN,
    ),
)


class ExtraColumns(NamedTuple):
    """A mapping of undeclared paths to column names, and whether the remaining paths go into ``OVERFLOW_COLUMN``."""

    names: Mapping[str, str]
    has_overflow: bool = False


def open_documents(documents: DataFrame) -> DataFrame:
    """Validate and parse each document, adding ``verdict`` and ``records`` (station JSON strings, null if unusable).

    ``body`` is retained only for documents that produced no records.
    """
    is_http_ok = F.col("http_status") < _MIN_HTTP_ERROR_STATUS
    records = F.col("records")
    verdict = (
        F.when(is_http_ok.isNull(), NO_RESPONSE)
        .when(~is_http_ok, HTTP_ERROR)
        .when(records.isNull(), MALFORMED)
        .when(F.array_size(records) == 0, EMPTY_LIST)
        .otherwise(GOOD)
    )
    stations = F.when(
        is_http_ok, parse_strict("body", _DOCUMENT_TYPE)["data"]["stations"]
    )
    # The generator blocks predicate pushdown, so downstream filters do not make Spark parse the body again.
    parsed = documents.withColumn("records", F.explode(F.array(stations)))
    return parsed.withColumns(
        {"verdict": verdict, "body": F.when(verdict != GOOD, F.col("body"))}
    )


def decode_records(
    parsed_documents: DataFrame,
    schema: StructType,
    extra_columns: ExtraColumns = ExtraColumns({}),
) -> DataFrame:
    """Return one flat row per record, and one per document without records; nothing is dropped.

    Nested objects become dotted columns and arrays become JSON strings. ``outcome`` marks each row
    as staged or rejected. Rejected rows include a ``reason`` and their original ``content``.
    """
    records_df = parsed_documents.select(
        "*", F.posexplode_outer("records").alias("list_index", "record")
    )
    records_df = records_df.withColumn(
        "fields", parse_fields("record", _json_read_type(schema))
    )
    columns = {
        ".".join(path): _leaf_value(path, data_type)
        for path, data_type in leaves(schema)
    }
    if any(extra_columns):
        records_df = records_df.withColumn("leaves", _undeclared_leaves(*columns))
        for path, name in extra_columns.names.items():
            columns.setdefault(name, F.try_element_at("leaves", F.lit(path)))
    if extra_columns.has_overflow:
        overflow = F.map_filter(
            "leaves", lambda path, _: ~path.isin(list(extra_columns.names))
        )
        columns[OVERFLOW_COLUMN] = F.nullif(F.to_json(overflow), F.lit("{}"))
    is_missing_id = F.col("station_id").isNull()
    return records_df.withColumn("station_id", columns.pop("station_id")).select(
        "system_id",
        "poll_id",
        "list_index",
        "station_id",
        *(column.alias(name) for name, column in columns.items()),
        "fetched_at",
        "landed_at",
        F.when(is_missing_id, REJECTED).otherwise(STAGED).alias("outcome"),
        F.when(F.col("verdict") != GOOD, F.col("verdict"))
        .when(is_missing_id, NO_STATION_ID)
        .alias("reason"),
        F.when(is_missing_id, F.coalesce("body", "record")).alias("content"),
    )


def select_staged_records(decoded: DataFrame) -> DataFrame:
    """Return the valid station records from the decoded rows."""
    return decoded.filter(F.col("outcome") == STAGED).drop(
        "outcome", *_REJECTION_COLUMNS
    )


def set_aside(decoded: DataFrame) -> DataFrame:
    """Return the rejected documents and records from the decoded rows, with their original content."""
    return decoded.filter(F.col("outcome") == REJECTED).select(
        *_LINEAGE_COLUMNS, *_REJECTION_COLUMNS
    )


@functools.cache
def _undeclared_leaves(*declared_paths: str) -> Column:
    """Return a map of undeclared paths to string values, wrapped in a generator to evaluate it once for all columns."""
    record = F.col("record")
    undeclared = F.map_filter(
        flatten_json(record), lambda path, _: ~path.isin(*declared_paths)
    )
    text_by_path = F.transform_values(undeclared, lambda _, value: get_leaf_text(value))
    return F.explode(
        F.array(F.when(~has_only_keys(record, declared_paths), text_by_path))
    )


def _json_read_type(declared: DataType) -> DataType:
    """Return the type for the JSON reader, which validates numbers and booleans but accepts any value as a string."""
    if isinstance(declared, StructType):
        return StructType(
            [
                StructField(field.name, _json_read_type(field.dataType))
                for field in declared
            ]
        )
    if isinstance(declared, StringType):
        return VariantType()
    if isinstance(declared, ArrayType):
        return StringType()
    return declared


@functools.cache
def _leaf_value(path: FieldPath, declared: DataType) -> Column:
    value = get_nested_field(("fields", *path))
    if isinstance(declared, ArrayType):
        # The second condition distinguishes a JSON array from a string that only looks like one.
        array_prefix = json.dumps(path[-1], ensure_ascii=False) + ":["
        return F.when(
            value.startswith("[") & F.col("record").contains(array_prefix),
            reformat_json(value),
        )
    if isinstance(declared, StringType):
        return variant_to_string(value, or_integer=path == ("station_id",))
    return value
