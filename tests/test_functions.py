import json
from datetime import datetime

import duckdb
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docklens.functions import clock
from docklens.functions.json_text import reformat_json
from docklens.functions.occupancy import percent_of_capacity
from docklens.operators.nested import encode_nested, flatten
from docklens.operators.normalize import normalize_text, normalize_types
from docklens.plans.queries import encode_nested_columns
from tests.builders import at, make_df, listing, make_poll, make_station_report, values
from tests.compare import assert_same_table


def test_occupancy_rate_status_and_color():
    cases = [
        (20, 5, 75.0, "Normal", "#32CD32"),
        (20, 18, 10.0, "Critical Empty", "#FF0000"),
        (20, 2, 90.0, "Critical Full", "#1E90FF"),
        (1000, 899, 10.1, "Normal", "#32CD32"),
        (3, 1, 66.67, "Normal", "#32CD32"),
        (32, 31, 3.13, "Critical Empty", "#FF0000"),
        (32, 33, -3.13, "Critical Empty", "#FF0000"),
        (0, 1, 0.0, "Critical Empty", "#FF0000"),
        (None, 2, 0.0, "Critical Empty", "#FF0000"),
        (20, None, None, "Normal", "#32CD32"),
    ]
    report_df = make_station_report(
        [listing(str(n), capacity) for n, (capacity, *_) in enumerate(cases)],
        [
            make_poll(at("03:00"), docks=docks, station=str(n))
            for n, (_, docks, *_) in enumerate(cases)
        ],
    )
    columns = (
        "capacity",
        "available_docks",
        "occupancy_rate",
        "station_status",
        "point_color",
    )
    assert [row[1:] for row in values(report_df, "station_id", *columns)] == cases


def test_rate_rounding_matches_duckdb(spark):
    select_exprs = "(id % 1000 - 200) / CAST(8 AS DOUBLE) AS amount, CAST(floor(id / 1000) + 1 AS BIGINT) AS capacity"
    rates_df = spark.sql(f"SELECT id, {select_exprs} FROM range(200000)").withColumn(
        "rate", percent_of_capacity("amount")
    )
    expected = duckdb.sql(
        f"SELECT id, {select_exprs}, round(amount / capacity * 100, 2) AS rate FROM range(200000) t(id)"
    )
    assert_same_table(rates_df, expected.to_arrow_table())


def test_surrogate_key():
    assert values(
        make_station_report([], [make_poll(at("03:59:59"))]), "station_id_hour_ts"
    ) == ["1816b193eaccd8366b7860133719bfb7"]


def test_time_arithmetic_ignores_session_time_zone(configure):
    configure("spark.sql.session.timeZone", "America/St_Johns")
    dst_gap_ts = datetime(2025, 3, 9, 2, 40, 0, 120)
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 500000)
    result_df = make_df(
        "t timestamp_ntz", [(dst_gap_ts,), (pre_epoch_ts,), (datetime(1970, 1, 2),)]
    ).select(
        clock.truncate_to_hour("t"),
        clock.from_epoch_hours(clock.epoch_hours("t")),
        clock.epoch_seconds("t"),
        clock.format_timestamp_micros("t"),
    )
    assert values(result_df) == [
        (
            datetime(1969, 12, 31, 23),
            datetime(1969, 12, 31, 23),
            -1,
            "1969-12-31 23:59:59.500000",
        ),
        (
            datetime(1970, 1, 2),
            datetime(1970, 1, 2),
            86400,
            "1970-01-02 00:00:00.000000",
        ),
        (
            datetime(2025, 3, 9, 2),
            datetime(2025, 3, 9, 2),
            1741488000,
            "2025-03-09 02:40:00.000120",
        ),
    ]


def test_encodes_only_nested_columns_as_json():
    df = make_df(
        "id int, name string, tags array<string>, sizes array<bigint>, extra struct<key: string>",
        [
            (1, "plain", ["a", "b"], [1, 2, 3], {"key": "value"}),
            (2, None, [], [None], None),
            (3, "", None, None, {}),
        ],
    )
    assert values(encode_nested(df)) == [
        (1, "plain", '["a", "b"]', "[1, 2, 3]", '{"key": "value"}'),
        (2, None, "[]", "[null]", None),
        (3, "", None, None, "{}"),
    ]


def test_encodes_maps_as_json_and_nan_as_null(spark):
    df = spark.sql("SELECT map('k', array(double('NaN'), 1.0D), 'é', NULL) AS m")
    assert values(encode_nested(df), "m") == ['{"k": [null, 1.0], "\\u00e9": null}']


def test_number_formatting_matches_json_dumps():
    numbers = [
        0.0,
        -0.0,
        2.0,
        0.1 + 0.2,
        1e7,
        -12345678.5,
        0.00012,
        1e-4,
        1e-5,
        1.5e-9,
        9e15,
        1e16,
        1.25e300,
    ]
    assert values(encode_nested(make_df("x array<double>", [(numbers,)])), "x") == [
        json.dumps(numbers)
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.lists(st.none() | st.text()), min_size=20))
def test_string_escaping_matches_json_dumps(string_arrays):
    string_arrays.append(
        ['\\u00E9, "x": /', "\\", "\x1f\x7f\n", "]屋🚲[", "a\\é" * 20_000]
    )
    df = make_df("n int, x array<string>", enumerate(string_arrays))
    encoded_df = encode_nested(df.withColumn("restyled", reformat_json(F.to_json("x"))))
    assert values(encoded_df) == [
        (n, json.dumps(items), json.dumps(items))
        for n, items in enumerate(string_arrays)
    ]


def test_station_info_history_encoding_matches_json_dumps(spark, data_dir):
    def normalize_missing_values(value):
        if isinstance(value, dict):
            return {
                key: normalize_missing_values(item)
                for key, item in value.items()
                if item is not None
            }
        if isinstance(value, list):
            return [
                normalize_missing_values(item) if item == item else None
                for item in value
            ]
        return value

    history_rows = pq.read_table(f"{data_dir}/station_info_history.parquet").to_pylist()
    rows_by_id = {row["record_id"]: row for row in history_rows}
    encoded_rows = encode_nested_columns(spark, data_dir).collect()
    assert len(encoded_rows) == len(history_rows)
    for row in encoded_rows:
        for column, actual in row.asDict().items():
            source = rows_by_id[row.record_id][column]
            assert actual == (
                json.dumps(normalize_missing_values(source))
                if isinstance(source, dict | list)
                else source
            )


def test_flatten_names_columns_by_path_and_preserves_arrays():
    schema = "id int, a struct<`b.c`: int, d: struct<e: array<int>>>"
    df = make_df(schema, [(1, {"b.c": 2, "d": {"e": [3]}}), (2, None)])
    assert flatten(df).columns == ["id", "a.b.c", "a.d.e"]
    assert values(flatten(df)) == [(1, 2, [3]), (2, None, None)]


def test_only_null_and_literal_none_become_empty_strings():
    df = make_df(
        "`a.b` string",
        [(text,) for text in (None, "None", "none", " None", "Nonesuch")],
    )
    assert values(normalize_text(df)) == [
        ("",),
        ("",),
        (" None",),
        ("Nonesuch",),
        ("none",),
    ]


def test_normalize_types_casts_to_warehouse_types(spark):
    df = spark.sql(
        "SELECT 1L a, 1 b, 1S c, 1.5F d, true e, now() f, array(1) g, DATE '2025-01-01' h"
    )
    dtypes = [dtype for _, dtype in normalize_types(df).dtypes]
    assert dtypes == [
        "bigint",
        "int",
        "string",
        "double",
        "boolean",
        "timestamp_ntz",
        "string",
        "string",
    ]
