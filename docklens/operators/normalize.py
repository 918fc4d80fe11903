"""Normalize staged columns for loading into warehouse tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from docklens.functions.columns import blank_if_missing, quoted
from docklens.operators.nested import encode_nested

# Maps source types to warehouse types. Any other type is stored as a string.
_WAREHOUSE_TYPES = {
    TimestampNTZType: TimestampNTZType(),
    TimestampType: TimestampNTZType(),
    LongType: LongType(),
    IntegerType: IntegerType(),
    DoubleType: DoubleType(),
    FloatType: DoubleType(),
    BooleanType: BooleanType(),
}


def normalize_types(df: DataFrame) -> DataFrame:
    """Cast every column to a warehouse type. Timezone-aware timestamps are converted using the session time zone."""
    df = encode_nested(df)
    casts = {}
    for field in df.schema:
        target_type = _WAREHOUSE_TYPES.get(type(field.dataType), StringType())
        if target_type != field.dataType:
            casts[field.name] = F.col(quoted(field.name)).cast(target_type)
    return df.withColumns(casts)


def normalize_text(df: DataFrame, except_for: Collection[str] = ()) -> DataFrame:
    """Replace missing values with empty strings in all string columns not listed in ``except_for``."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: blank_if_missing(name) for name in string_cols if name not in except_for}
    )
