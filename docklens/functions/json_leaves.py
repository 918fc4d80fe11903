"""Losslessly flatten JSON objects with an unknown schema, entirely in the JVM.

All functions expect compact JSON, as produced by Spark's JSON reader.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from docklens.functions.json_text import (
    STRING_CONTENT,
    format_plain_decimal,
    reformat_json,
)

_STRING_PATTERN = f'"{STRING_CONTENT}"'
# Spark's reader returns every value as text, so JSON strings get this prefix to distinguish them from other types.
_STRING_MARKER = "s"


def flatten_json(record: Column) -> Column:
    """Flatten a JSON object into a map of dotted paths to values, for ``get_leaf_type`` and ``get_leaf_text``.

    Arrays are treated as leaves. Duplicate keys or paths keep the last value. Non-object input returns null.
    """

    def expand_entry(entry: Column) -> Column:
        members = _deduplicate_entries(
            F.map_entries(F.from_json(entry["value"], "map<string, string>"))
        )
        children = F.transform(
            members, lambda member: _prefix_member_key(entry, member)
        )
        return F.when(entry["value"].startswith("{"), children).otherwise(
            F.array(entry)
        )

    root = F.struct(
        F.lit(""),
        F.regexp_replace(record, f'"({STRING_CONTENT})"', f'"{_STRING_MARKER}$1"'),
    )
    levels = F.sequence(F.lit(0), F.regexp_count(record, F.lit(r'":\{')))
    initial_entries = F.array(root).cast("array<struct<key: string, value: string>>")
    leaves = F.aggregate(
        levels,
        initial_entries,
        lambda entries, _: F.flatten(F.transform(entries, expand_entry)),
        _deduplicate_entries,
    )
    leaves_by_path = F.transform_keys(
        F.map_from_entries(leaves), lambda path, _: F.substr(path, F.lit(2))
    )
    return F.when(
        record.startswith("{"),
        F.map_filter(leaves_by_path, lambda _, value: value.isNotNull()),
    )


def get_leaf_type(value: Column) -> Column:
    """Return the leaf type: ``string``, ``list``, ``boolean``, ``bigint`` (no fraction or exponent) or ``double``."""
    return (
        F.when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("["), "list")
        .when(value.isin("true", "false"), "boolean")
        .when(value.contains("."), "double")
        .otherwise("bigint")
    )


def get_leaf_text(value: Column) -> Column:
    """Return a leaf as text: strings and booleans as is, arrays as storage-format JSON, numbers as plain decimals."""
    return (
        F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))
        .when(
            value.startswith("["),
            reformat_json(
                F.regexp_replace(value, f'"{_STRING_MARKER}({STRING_CONTENT})"', '"$1"')
            ),
        )
        .when(value.contains("."), format_plain_decimal(value))
        .otherwise(value)
    )


def extract_structure(record: Column) -> Column:
    """Replace string and numeric values with minimal placeholders, preserving keys and value types."""
    structure_pattern = rf"\G((?:{_STRING_PATTERN}:|[\[\]{{}},]|true|false|null)*+)"
    return F.regexp_replace(
        record,
        rf'{structure_pattern}(?:("){STRING_CONTENT}"|-?(?:\d*(\d\.))?[-+\dE]++)',
        r"$1$2$3\0$2",
    )


def has_only_keys(record: Column, keys: Iterable[str]) -> Column:
    """Cheaply check that an object has no paths beyond the given top-level keys. May give false negatives."""
    value_pattern = (
        rf'{_STRING_PATTERN}|\[(?:[^"\[\]]++|{_STRING_PATTERN})*+\]|[^",\[{{}}]++'
    )
    return record.rlike(
        rf'\A\{{(?:"(?:{"|".join(map(re.escape, keys))})":(?:{value_pattern})[,}}])*+\z'
    )


def _prefix_member_key(parent: Column, member: Column) -> Column:
    """Prefix a member's key with its parent path, replacing the key's string marker with a dot."""
    return member.withField(
        "key", F.concat(parent["key"], F.overlay(member["key"], F.lit("."), 1))
    )


def _deduplicate_entries(entries: Column) -> Column:
    def keep_last_per_key(items: Column) -> Column:
        keys, size = items["key"], F.size(items)
        deduplicated = F.filter(
            items,
            lambda entry, index: ~F.array_contains(
                F.slice(keys, index + 2, size), entry["key"]
            ),
        )
        return F.when(F.size(F.array_distinct(keys)) == size, items).otherwise(
            deduplicated
        )

    # Bind the entries to a lambda variable so they are not re-evaluated on every reference.
    return F.transform(F.array(entries), keep_last_per_key)[0]
