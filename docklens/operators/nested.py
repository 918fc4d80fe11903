"""Reshape nested records for flat tables."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from docklens.functions.columns import quoted
from docklens.functions.json_text import serialize_json

FieldPath = tuple[str, ...]


def is_nested(data_type: DataType) -> bool:
    """Return whether the type is a struct, array or map."""
    return isinstance(data_type, StructType | ArrayType | MapType)


def leaves(
    schema: StructType, parent: FieldPath = ()
) -> Iterator[tuple[FieldPath, DataType]]:
    """Recursively yield the path and type of every non-struct field, in schema order."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from leaves(field.dataType, (*parent, field.name))
        else:
            yield (*parent, field.name), field.dataType


def prune_schema(
    schema: StructType, dotted_paths: Collection[str], prefix: str = ""
) -> StructType:
    """Prune a schema to the leaf fields in ``dotted_paths`` and their parent structs."""
    pruned = StructType()
    for field in schema:
        if not isinstance(field.dataType, StructType):
            if prefix + field.name in dotted_paths:
                pruned.add(field)
        elif child_schema := prune_schema(
            field.dataType, dotted_paths, f"{prefix}{field.name}."
        ):
            pruned.add(field.name, child_schema)
    return pruned


def get_nested_field(path: Sequence[str]) -> Column:
    """Return the field at ``path``, which starts with a top-level column name."""
    return F.col(".".join(map(quoted, path)))


def flatten(df: DataFrame, separator: str = ".") -> DataFrame:
    """Flatten structs into one column per leaf field, named by its path. Arrays are not exploded."""
    return df.select(
        *(
            get_nested_field(path).alias(separator.join(path))
            for path, _ in leaves(df.schema)
        )
    )


def encode_nested(df: DataFrame) -> DataFrame:
    """Serialize array, struct and map columns as JSON strings, leaving other columns unchanged."""
    nested = [field for field in df.schema if is_nested(field.dataType)]
    return df.withColumns(
        {
            field.name: serialize_json(get_nested_field([field.name]), field.dataType)
            for field in nested
        }
    )
