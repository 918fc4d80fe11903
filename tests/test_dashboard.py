import numpy as np
import pytest

from docklens.dashboard import panels
from docklens.dashboard.panels import BoundingBox
from docklens.dashboard.stored import dashboard_panels
from docklens.plans.marts import Sources, build_marts
from tests.builders import (
    at,
    make_info_df,
    listing,
    make_poll,
    make_station_report,
    status_rows,
    values,
)


def test_select_from_report_matches_select_from_sources(storage):
    info_df = make_info_df(listing("a"), listing("b"))
    status_df = status_rows(
        make_poll(at("23:00"), docks=10, station="a"),
        make_poll(at("23:59:59.999999"), docks=5, station="b"),
        make_poll(at("00:00", day=1), docks=0, station="b"),
    )
    build_marts(storage, Sources(info_df, status_df))
    for hour, status_filter, expected in (
        (None, None, ["b"]),
        (None, "Critical Empty", []),
        (at("23:30"), None, ["a", "b"]),
        (at("23:00"), "Critical Empty", ["a"]),
        (at("12:00", day=7), None, []),
    ):
        assert (
            values(
                panels.select_from_report(storage.report, hour, status_filter),
                "station_id",
            )
            == expected
        )
        assert (
            values(
                panels.select_from_sources(info_df, status_df, hour, status_filter),
                "station_id",
            )
            == expected
        )


def test_panels_for_selected_hour_read_one_report_partition(storage):
    info_df = make_info_df(
        listing("a", 10),
        listing("b", 20),
        listing("c", 30, lat=47.0),
        listing("d", 40, lat=None),
    )
    status_df = status_rows(
        *(
            make_poll(at("08:10", day), 1, 0, station_id)
            for day in range(3)
            for station_id in "abcd"
        ),
        make_poll(at("08:00", 1))
    )
    build_marts(storage, Sources(info_df, status_df))
    panel_dfs = dashboard_panels(
        storage.report,
        at("08:00", day=1),
        "Critical Full",
        BoundingBox(45, 46, 7, 8),
        limit=1,
    )
    assert values(panel_dfs.pop("hours"), "stations") == [4, 4, 5]
    assert values(panel_dfs["status"]) == [
        ("Critical Empty", 1, 5),
        ("Critical Full", 4, 4),
    ]
    assert values(panel_dfs["totals"]) == [("All", 4, 4)]
    assert values(panel_dfs["table"], "row_no", "item") == list(
        enumerate("abcd", start=1)
    )
    assert values(panel_dfs["map"], "row_no", "item") == [(1, "b")]
    assert {
        path.split("/")[-2]
        for panel_df in panel_dfs.values()
        for path in panel_df.inputFiles()
    } == {"partition_day=2025-01-02"}


def test_rejects_unknown_status():
    with pytest.raises(ValueError, match="Empty"):
        panels.select_from_sources(make_info_df(), status_rows(), status="Empty")


def test_empty_report_has_no_totals():
    assert (
        panels.compute_network_totals(
            panels.select_from_sources(make_info_df(), status_rows())
        ).count()
        == 0
    )


def test_map_viewport_spans_antimeridian():
    stations = [
        listing("a", None, 0.0, 179.0),
        listing("b", 9, 0.0, -179.0),
        listing("c", 50, 1.0, 0.0),
        listing("d", 9, 1.0, 180.0),
    ]
    report_df = make_station_report(
        stations, [make_poll(at("01:00"), station=station_id) for station_id in "abcde"]
    )
    viewport = BoundingBox(south=-1, north=1, west=179, east=-179)
    assert values(
        panels.build_map_viewport(report_df, viewport, 5), "row_no", "station_id"
    ) == [(1, "b"), (2, "d"), (3, "a")]
    assert values(panels.build_map_viewport(report_df, viewport, 1), "station_id") == [
        "b"
    ]
