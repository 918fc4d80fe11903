import pytest

from docklens.operators.assertions import InvalidSourceError
from docklens.plans.loads import load_table
from tests.builders import at, make_info_df, listing, make_poll, status_rows, values


@pytest.mark.parametrize("name", ["raw_station_info", "raw_station_status", "archive"])
def test_empty_source_does_not_create_table(storage, name):
    assert load_table(storage, status_rows(), name).outcome == "empty_source"
    assert not storage.table("warehouse", name).exists()


def test_station_info_is_overwritten_in_any_mode_unless_source_is_empty(storage):
    load_table(storage, make_info_df(listing("a")), "raw_station_info")
    load_table(
        storage,
        make_info_df(listing("b", name="None")).drop("has_kiosk"),
        "RAW_STATION_INFO",
        "append",
    )
    load_table(storage, make_info_df(), "raw_station_info")
    assert values(storage.info.read(), "station_id", "name", "short_name") == [
        ("b", "", "")
    ]
    assert "has_kiosk" not in storage.info.schema().names


def test_status_loads_only_rows_after_watermark(storage):
    watermark = at("03:00:00.000001")
    first_load = load_table(
        storage, status_rows(make_poll(watermark, bikes=1)), "raw_station_status"
    )
    source_df = status_rows(
        make_poll(at("03:00"), bikes=2),
        make_poll(watermark, bikes=3),
        make_poll(at("03:00:00.000002"), bikes=4),
    )
    second_load = load_table(storage, source_df, "Raw_Station_Status")
    third_load = load_table(storage, source_df, "raw_station_status")

    assert values(storage.status.read(), "num_bikes_available") == [1, 4]
    assert (first_load.mark_before, first_load.mark_after) == (None, watermark)
    assert (second_load.rows_loaded, second_load.mark_after) == (
        1,
        at("03:00:00.000002"),
    )
    assert third_load.outcome == "nothing_new"


def test_other_tables_respect_write_mode(storage):
    source_df = make_info_df(listing("a", name="None"))
    for mode, expected_count in (("append", 1), ("append", 2), ("replace", 1)):
        load_table(storage, source_df, "Archive", mode)
        assert (
            values(storage.table("warehouse", "archive").read(), "name")
            == ["None"] * expected_count
        )


def test_invalid_source_raises_without_modifying_target(storage):
    load_table(storage, make_info_df(listing("a")), "raw_station_info")
    load_table(storage, status_rows(make_poll(at("01:00"))), "raw_station_status")
    for source_df, table_name in (
        (make_info_df(listing(None)), "raw_station_info"),
        (make_info_df(listing("b")).drop("capacity"), "raw_station_info"),
        (status_rows(make_poll(at("02:00"), station=None)), "raw_station_status"),
        (status_rows(make_poll(None), make_poll(at("02:00"))), "raw_station_status"),
    ):
        with pytest.raises(InvalidSourceError):
            load_table(storage, source_df, table_name)
    assert values(storage.info.read(), "station_id") == ["a"]
    assert storage.status.read().count() == 1
