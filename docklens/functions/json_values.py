"""Strict JSON parsing. By default, Spark's reader accepts many kinds of invalid JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docklens.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_fields(text: ColumnOrName, schema: StructType | str) -> Column:
    """Parse a JSON object. A field with a mismatched type becomes null without affecting the other fields."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_strict(text: ColumnOrName, data_type: str) -> Column:
    """Parse a JSON value, returning null unless the entire input is valid JSON matching ``data_type``."""
    # The parser stops after the first value. It only reaches the sentinel field if there is no trailing content.
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"complete":true}'))
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "damage"}
    parsed = F.from_json(
        wrapped, f"value {data_type}, complete boolean, damage string", options
    )
    # Bind the result to a lambda variable so the JSON is not re-parsed on every reference.
    return F.transform(
        F.array(parsed),
        lambda x: F.when(x["complete"] & x["damage"].isNull(), x["value"]),
    )[0]


def is_json_integer(variant_type: Column) -> Column:
    """Check whether a ``schema_of_variant`` result represents a number with no fraction or exponent."""
    exceeds_bigint = variant_type.startswith("DECIMAL") & variant_type.rlike(
        r"\((19|[23]\d),0\)"
    )
    return (variant_type == "BIGINT") | exceeds_bigint


def variant_to_string(variant: Column, or_integer: bool = False) -> Column:
    """Return a variant's string value, or an integer's exact digits if ``or_integer`` is set; otherwise null."""
    variant_type = F.schema_of_variant(variant)
    is_string = variant_type == "STRING"
    return F.when(
        is_string | is_json_integer(variant_type) if or_integer else is_string,
        variant.cast("string"),
    )
