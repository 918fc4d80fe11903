"""JSON serialization for arrays and objects stored in flat tables.

The storage format matches Python's ``json.dumps``: ASCII only, with one space after each comma and
colon separator. Spark's ``to_json`` differs in spacing, escaping and number notation.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StructType,
)

# Matches the contents of a JSON string, excluding the enclosing quotes.
STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
# Matches up to and including the next comma or colon outside a string.
_UP_TO_SEPARATOR = r'\G((?:[^",:]++|"(?:[^"\\]++|\\.)*+")*+[,:])'
# Fast-path patterns: text that needs no escaping, and JSON with no escapes or exponents to rewrite.
_PLAIN_TEXT = r"\A[ !#-\[\]-~]*+\z"
_PLAIN_JSON = r"\A(?:[ -DF-\[\]-~]++|(?<!\d)E)*+\z"
# Matches a \u escape, a run of characters that need escaping, or a run that does not.
_ESCAPE_TOKEN = r"\\u[0-9A-Fa-f]{4}|[^ -~]++|(?:[ -\[\]-~]++|\\[^u])++"
# Matches a number or the text between numbers.
_NUMBER_TOKEN = rf'-?\d[-+.\dE]*+|(?:"{STRING_CONTENT}"|[^-"\d]++)++'

# Numbers with a magnitude in this range are written without an exponent.
_PLAIN_FROM, _PLAIN_BELOW = 1e-4, 1e16


def reformat_json(compact_json: Column) -> Column:
    """Convert compact JSON to the storage format, preserving key order."""

    def reformat_number(token: Column) -> Column:
        return F.when(
            token.rlike(r"\A-?\d.*E"), _render_float(token.try_cast("double"))
        ).otherwise(token)

    tokens = F.regexp_extract_all(compact_json, F.lit(_NUMBER_TOKEN), 0)
    normalized = _escape_non_ascii(
        F.array_join(F.transform(tokens, reformat_number), "")
    )
    return F.regexp_replace(
        F.when(compact_json.rlike(_PLAIN_JSON), compact_json).otherwise(normalized),
        _UP_TO_SEPARATOR,
        "$1 ",
    )


def format_plain_decimal(number: Column) -> Column:
    """Format a numeric string of any magnitude without an exponent or redundant zeros, e.g. ``6.0E1`` as ``60``."""
    exponent = F.coalesce(
        F.regexp_extract(number, r"E(.+)", 1).try_cast("int"), F.lit(0)
    )
    integer_length = F.length(F.regexp_extract(number, r"\d+", 0)) + F.greatest(
        exponent, F.lit(0)
    )
    zero = F.lit("0")
    digits = F.concat(
        F.repeat(zero, -exponent),
        F.regexp_replace(number, r"E.+|\D", ""),
        F.repeat(zero, exponent),
    )
    decimal_text = F.overlay(digits, F.lit("."), integer_length + 1, 0)
    sign = F.when(number.try_cast("double") < 0, "-").otherwise("")
    return F.concat(sign, F.regexp_replace(decimal_text, r"\A0+(?=\d)|\.?0*\z", ""))


def serialize_json(value: Column, data_type: DataType) -> Column:
    """Serialize an arbitrarily nested value to JSON in the storage format.

    Null input returns null. Null struct fields are omitted; null array elements and NaN become ``null``.
    """
    if isinstance(data_type, StructType):
        members = [
            F.concat(
                F.lit(json.dumps(field.name) + ": "),
                serialize_json(value[field.name], field.dataType),
            )
            for field in data_type
        ]
        text = _enclose("{", F.concat_ws(", ", *members), "}")
    elif isinstance(data_type, MapType):
        members = F.transform(
            F.map_entries(value),
            lambda entry: _render_entry(entry, data_type.valueType),
        )
        text = _enclose("{", F.array_join(members, ", "), "}")
    elif isinstance(data_type, ArrayType):
        items = F.transform(
            value, lambda item: serialize_json(item, data_type.elementType)
        )
        text = _enclose("[", F.array_join(items, ", ", "null"), "]")
    elif isinstance(data_type, FloatType | DoubleType):
        text = _render_float(value)
    elif isinstance(data_type, NumericType | BooleanType):
        text = value.cast("string")
    else:
        text = _render_string(value.cast("string"))
    return F.when(value.isNotNull(), text)


def _enclose(prefix: str, content: Column, suffix: str) -> Column:
    return F.concat(F.lit(prefix), content, F.lit(suffix))


def _render_entry(entry: Column, value_type: DataType) -> Column:
    value = F.coalesce(serialize_json(entry["value"], value_type), F.lit("null"))
    return F.concat(_render_string(entry["key"].cast("string")), F.lit(": "), value)


def _render_string(text: Column) -> Column:
    escaped = _escape_non_ascii(F.btrim(F.to_json(F.array(text)), F.lit("[]")))
    return F.when(text.rlike(_PLAIN_TEXT), _enclose('"', text, '"')).otherwise(escaped)


def _render_float(number: Column) -> Column:
    """Format a float from the JVM's shortest representation, using scientific notation only where Python does."""
    jvm_text = number.cast("string")
    fixed_point = F.regexp_replace(
        jvm_text.try_cast("decimal(38,21)").cast("string"), r"(\.\d+?)0*$", "$1"
    )
    exponent = F.substring_index(jvm_text, "E", -1).try_cast("int")
    scientific = F.format_string(
        "%se%+03d", F.regexp_replace(jvm_text, r"(\.0)?E.*", ""), exponent
    )
    return (
        F.when(F.isnan(number), "null")
        .when(~jvm_text.contains("E"), jvm_text)
        .when(
            (F.abs(number) >= _PLAIN_FROM) & (F.abs(number) < _PLAIN_BELOW), fixed_point
        )
        .otherwise(scientific)
    )


def _escape_non_ascii(text: Column) -> Column:
    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(_ESCAPE_TOKEN), 0), _escape_token),
        "",
    )


def _escape_token(token: Column) -> Column:
    code_units = F.lower(F.hex(F.encode(token, "UTF-16BE")))
    return (
        F.when(token.startswith("\\u"), F.lower(token))
        .when(F.ascii(token).between(ord(" "), ord("~")), token)
        .otherwise(F.regexp_replace(code_units, "(.{4})", r"\\u$1"))
    )
