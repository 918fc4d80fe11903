"""Tests for feed parsing and staging. All responses, including malformed ones, are synthetic."""

import json
import os

import pytest

from docklens.analytics.timelines import compute_daily_flows
from docklens.plans.ingest import stage_info, stage_status
from docklens.quality.audits import summarize_freshness
from docklens.sources.documents import (
    decode_records,
    open_documents,
    set_aside,
    select_staged_records,
)
from docklens.sources.feeds import INFO_FEED, STATUS_FEED, read_json_files
from docklens.sources.tables import Table
from tests.builders import at, body, document, documents, values


def decoded(feed, *records):
    return decode_records(
        open_documents(documents(document(1, at("01:00"), body(*records)))),
        feed.record_schema(),
    )


def test_classifies_documents_by_http_status_and_body():
    valid_body = body({"station_id": "1"})
    cases = [
        (None, valid_body, "no_response"),
        (400, valid_body, "http_error"),
        (399, valid_body, "good"),
        (200, f" \n{valid_body}\n", "good"),
        (200, body(), "empty_list"),
        *(
            (200, text, "malformed")
            for text in (
                None,
                "",
                "<html>",
                valid_body[:-1],
                valid_body + "}",
                valid_body + valid_body,
                f"[{valid_body}]",
            )
        ),
        (200, valid_body.replace('"', "'"), "malformed"),
        (200, valid_body.replace("60", "NaN"), "malformed"),
        (200, '{"data": {"stations": {"station_id": "1"}}}', "malformed"),
        (200, '{"data": {"Stations": []}}', "malformed"),
    ]
    landing_df = documents(
        *(
            document(n, at("01:00"), text, http_status=code)
            for n, (code, text, _) in enumerate(cases)
        )
    )
    assert values(open_documents(landing_df), "poll_id", "verdict") == [
        (n, case[2]) for n, case in enumerate(cases)
    ]


def test_station_ids_are_strings_or_exact_integers():
    station_ids = [
        "007 ",
        1700274275382296778,
        9700274275382296778,
        -4,
        1.0,
        True,
        None,
        ["1"],
    ]
    df = decoded(
        STATUS_FEED, *({"station_id": station_id} for station_id in station_ids), {}, 5
    )
    assert values(select_staged_records(df), "list_index", "station_id") == list(
        enumerate(map(str, station_ids[:4]))
    )
    assert values(set_aside(df), "reason") == ["no_station_id"] * 6


def test_type_mismatch_nulls_only_the_affected_field():
    df = decoded(
        INFO_FEED,
        {
            "station_id": "1",
            "name": 5,
            "lat": "46.5",
            "capacity": 20.0,
            "rental_methods": "[]",
            "kiosk": [],
            "lon": 7,
        },
        {
            "station_id": "2",
            "name": "None",
            "rental_methods": ["CLÉ", None],
            "kiosk": {"hours": {"opens": "8"}},
        },
    )
    assert values(
        df, "name", "lat", "lon", "capacity", "rental_methods", "`kiosk.hours.opens`"
    ) == [
        (None, None, 7.0, None, None, None),
        ("None", None, None, None, '["CL\\u00c9", null]', "8"),
    ]


def test_objects_in_arrays_preserve_key_order():
    df = decoded(
        STATUS_FEED,
        {"station_id": "1", "vehicle_types_available": [{"z": "a,b:c", "count": 2}]},
    )
    assert values(df, "vehicle_types_available") == ['[{"z": "a,b:c", "count": 2}]']


def test_status_documents_are_staged_once_across_runs(storage):
    first_doc = document(
        1, at("01:00", day=5), body({"station_id": "a"}, {"station_id": "a"}, {})
    )
    malformed_doc = document(2, at("01:10", day=5), "<html>")
    late_doc = document(
        3, at("01:00"), body({"station_id": "b"}), landed_at=at("09:00", day=5)
    )
    out_of_order_doc = document(4, at("00:50", day=5), body({"station_id": "c"}))
    staging = storage.staged_status

    assert (
        stage_status(
            documents(first_doc, first_doc, malformed_doc), staging
        ).rows_fetched
        == 2
    )
    all_documents_df = documents(
        first_doc, first_doc, malformed_doc, late_doc, out_of_order_doc
    )
    assert stage_status(all_documents_df, staging).rows_fetched == 2
    assert stage_status(all_documents_df, staging).rows_fetched == 0
    assert values(select_staged_records(staging.read()), "station_id") == [
        "a",
        "a",
        "b",
        "c",
    ]
    assert values(set_aside(staging.read()), "reason", "content") == [
        ("malformed", "<html>"),
        ("no_station_id", "{}"),
    ]


def test_stage_info_keeps_latest_valid_snapshot_per_system(storage):
    staging = storage.staged_info

    def stage_and_get_ids(*docs):
        stage_info(documents(*docs), staging)
        return values(select_staged_records(staging.read()), "station_id")

    other_system_doc = document(2, at("04:00"), body({"station_id": "x"}), system_id=2)
    assert stage_and_get_ids(
        document(1, at("04:00"), body({"station_id": "a"}, {"station_id": "b"})),
        other_system_doc,
    ) == list("abx")
    stale_doc = document(
        3, at("01:00"), body({"station_id": "old"}), landed_at=at("09:00")
    )
    assert stage_and_get_ids(
        other_system_doc,
        stale_doc,
        document(4, at("08:00"), body()),
        document(5, at("08:30"), "{"),
    ) == list("abx")
    assert stage_and_get_ids(
        document(6, at("12:00"), body({"station_id": "c"}))
    ) == list("cx")
    assert stage_and_get_ids(document(7, at("16:00"), body({"name": "no id"}))) == ["x"]


def test_discovered_fields_evolve_staging_schema(storage):
    staging = storage.staged_status
    stage_status(
        documents(document(1, at("01:00"), body({"station_id": "a", "volts": 12}))),
        staging,
    )
    extended_record = {
        "station_id": "b",
        "volts": 11.5,
        "lock": {"jammed": True, "codes": [1, 2]},
        "Volts": 1,
        "poll_id": 9,
    }
    result = stage_status(
        documents(document(2, at("02:00"), body(extended_record))), staging
    )
    assert set(result.added_columns) == {
        "lock.codes",
        "lock.jammed",
        "Volts~1",
        "poll_id~1",
    }
    stage_status(
        documents(document(3, at("03:00"), body({"station_id": "c", "Volts": "off"}))),
        staging,
    )
    assert values(
        staging.read(),
        "poll_id",
        "volts",
        "`lock.jammed`",
        "`lock.codes`",
        "Volts~1",
        "poll_id~1",
    ) == [
        (1, "12", None, None, None, None),
        (2, "11.5", "true", "[1, 2]", "1", "9"),
        (3, None, None, None, "off", None),
    ]


def make_raw_body(*json_fragments):
    records = ", ".join(
        f'{{"station_id": "a", {fragment}}}' for fragment in json_fragments
    )
    return f'{{"data": {{"stations": [{records}]}}}}'


def test_declared_type_takes_precedence_over_mismatched_value(storage):
    landing_df = documents(
        document(
            1,
            at("01:00"),
            make_raw_body('"power": {"source": ["x"]}', '"power": {"source": "grid"}'),
        )
    )
    stage_status(landing_df, storage.staged_status, typed=True)
    assert values(storage.staged_status.read(), "list_index", "`power.source`") == [
        (0, None),
        (1, "grid"),
    ]
    assert "is_charging" not in storage.staged_status.columns()


def test_number_formatting_in_arrays_matches_json_dumps():
    numbers = [12345678.5, 0.0001, 1e-07, 1e16, -2.5, 10**20, "1.0E-4"]
    assert values(
        decoded(INFO_FEED, {"station_id": "1", "rental_methods": numbers}),
        "rental_methods",
    ) == [json.dumps(numbers)]


@pytest.mark.parametrize("from_files", [False, True])
@pytest.mark.parametrize("feed", ["info", "status"])
def test_documents_are_staged_once_regardless_of_landing_time(
    spark, storage, tmp_path, feed, from_files
):
    stage_fn, staging = {
        "info": (stage_info, storage.staged_info),
        "status": (stage_status, storage.staged_status),
    }[feed]
    docs = []

    def land_and_stage(*days):
        for day in days:
            system_id = len(docs)
            fetched_at = at("01:00", day)
            docs.append(
                document(
                    system_id,
                    fetched_at,
                    body({"station_id": str(day)}),
                    system_id=system_id,
                )
            )
            path = (
                tmp_path / "feed" / str(system_id) / f"{fetched_at:%Y%m%dT%H%M%S}.json"
            )
            path.parent.mkdir(parents=True)
            path.write_text(docs[-1]["body"])
            os.utime(path, (0, fetched_at.timestamp()))
        return stage_fn(
            (
                read_json_files(spark, str(tmp_path / "feed"))
                if from_files
                else documents(*docs)
            ),
            staging,
        )

    land_and_stage(4, 99)
    land_and_stage(0, 5)
    assert land_and_stage().rows_fetched == 0
    assert values(select_staged_records(staging.read()), "station_id") == [
        "0",
        "4",
        "5",
        "99",
    ]


def test_staging_is_idempotent_after_crash_before_ledger_write(spark, storage):
    landing_df = documents(
        document(1, at("01:00"), body({"station_id": "a"})),
        document(2, at("02:00"), "<html>"),
    )
    stage_status(landing_df, storage.staged_status)
    poll_ledger = Table(spark, f"{storage.staged_status.path}_polls")
    poll_ledger.replace(poll_ledger.read().limit(0))
    assert stage_status(landing_df, storage.staged_status).rows_fetched == 0
    assert storage.staged_status.read().count() == poll_ledger.read().count() == 2


def test_json_file_timestamp_comes_from_filename_or_mtime(spark, tmp_path, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    (tmp_path / "7").mkdir()
    (tmp_path / "7" / "20250101T031500.json").write_text(
        body({"station_id": "a"}).replace(", ", ",\n")
    )
    (tmp_path / "latest.json").write_text(body())
    os.utime(tmp_path / "latest.json", (0, 1735689600))
    (tmp_path / "notes.txt").write_text("not a response")

    parsed_df = open_documents(read_json_files(spark, str(tmp_path)))
    assert values(parsed_df, "system_id", "fetched_at", "verdict") == [
        (0, at("00:00"), "empty_list"),
        (7, at("03:15"), "good"),
    ]


def test_late_redelivered_poll_is_not_staged_twice(storage):
    payload = body({"station_id": "a"})
    stage_status(
        documents(document(1, at("01:00"), payload), document(2, at("20:00"), payload)),
        storage.staged_status,
    )
    redelivered_doc = document(1, at("01:00"), payload, landed_at=at("21:00"))
    assert (
        stage_status(documents(redelivered_doc), storage.staged_status).rows_fetched
        == 0
    )


def test_discovered_info_fields_are_preserved_across_runs(storage):
    for system_id in (1, 2):
        response = document(
            system_id,
            at("01:00"),
            body({"station_id": system_id, "age": 7}),
            system_id=system_id,
        )
        stage_info(documents(response), storage.staged_info)
    assert values(storage.staged_info.read(), "station_id", "age") == [
        ("1", "7"),
        ("2", "7"),
    ]
