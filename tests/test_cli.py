"""End-to-end tests of the hourly job and other CLI commands, from synthetic JSON files to dashboard output."""

import pytest

from docklens.cli import main
from docklens.plans.hourly import run_hourly
from docklens.streaming.live import LiveMarts
from tests.builders import at, body, values


@pytest.fixture
def land(tmp_path):
    """Return a function that writes a feed response to the landing directory in the poller's layout."""
    for feed in ("info", "status"):
        (tmp_path / "landing" / f"station_{feed}_feed" / "1").mkdir(parents=True)

    def write_response(feed, time, *records):
        path = (
            tmp_path
            / "landing"
            / f"station_{feed}_feed"
            / "1"
            / f"{at(time):%Y%m%dT%H%M%S}.json"
        )
        path.write_text(body(*records))

    write_response.folder = str(tmp_path / "landing")
    return write_response


def test_two_hourly_runs_then_dashboard_and_quality_checks(storage, land, capsys):
    land("info", "03:00", {"station_id": "a", "name": "Quay", "capacity": 20})
    land(
        "status",
        "03:10",
        {"station_id": "a", "num_bikes_available": 15, "num_docks_available": 5},
    )
    assert main(["run", land.folder, storage.root]) == 0
    land("info", "04:00", {"station_id": "a", "name": "New Quay", "capacity": 50})
    land(
        "status",
        "04:10",
        {"station_id": "a", "num_docks_available": 5},
        {"station_id": 7},
    )
    assert main(["run", land.folder, storage.root]) == 0
    assert "status: 2 fetched, 2 loaded" in capsys.readouterr().out
    assert values(
        storage.report.read(), "hour_ts", "station_id", "station_name", "station_status"
    ) == [
        (at("03:00"), "a", "Quay", "Normal"),
        (at("04:00"), "7", None, "Critical Empty"),
        (at("04:00"), "a", "New Quay", "Critical Full"),
    ]

    main(["dashboard", storage.root, "--status", "Critical Full"])
    main(["describe", storage.root])
    stdout = capsys.readouterr().out
    assert "New Quay" in stdout
    assert "occupancy_rate (double)" in stdout

    storage.dimension.append(storage.dimension.read())
    assert main(["check", storage.root]) == 1
    assert main(["build", storage.root, "--select", "dim_station"]) == 0
    assert main(["check", storage.root]) == 0


def test_new_fields_are_loaded_and_dispatch_writes_routes(
    spark, storage, land, tmp_path
):
    def make_station(station_id, lat):
        return {
            "station_id": station_id,
            "lat": lat,
            "lon": 7,
            "capacity": 10,
            "roof": {"solar": True},
        }

    docks = {"full": 0, "empty": 10}
    land("info", "03:00", make_station("full", 46), make_station("empty", 46.01))
    land(
        "status",
        "03:10",
        *(
            {"station_id": station_id, "num_docks_available": n, "volts": 12}
            for station_id, n in docks.items()
        ),
    )
    assert main(["run", land.folder, storage.root]) == 0
    assert values(storage.info.read(), "`roof.solar`") == ["true", "true"]
    assert values(storage.status.read(), "volts") == ["12", "12"]

    main(["dispatch", storage.root, "--output", str(tmp_path / "routes")])
    stops = values(
        spark.read.parquet(str(tmp_path / "routes")),
        "stop_no",
        "station_id",
        "action",
        "bikes",
    )
    assert stops == [(1, "full", "pick_up", 5), (2, "empty", "drop_off", 5)]


def test_hourly_run_handles_empty_landing_directory(spark, storage, land):
    result = run_hourly(spark, land.folder, storage.root)
    assert result.status_loaded.outcome == "empty_source"
    assert result.gate.passed
    assert storage.report.read().count() == 0


def test_streamed_files_are_loaded_once(storage, land):
    for time in ("05:00", "01:00"):
        land("status", time, {"station_id": "a"})
        main(["stream", f"{land.folder}/station_status_feed", storage.root])
    assert values(storage.status.read(), "fetched_at") == [at("01:00"), at("05:00")]


def test_live_report_updates_from_info_and_status_streams(storage, land):
    land("info", "03:00", {"station_id": "a", "capacity": 10})
    main(["stream", f"{land.folder}/station_info_feed", storage.root, "--feed", "info"])
    live_marts = LiveMarts(storage)
    for time, docks, expected_status in (
        ("03:40", 0, "Critical Full"),
        ("03:10", 8, "Normal"),
    ):
        land("status", time, {"station_id": "a", "num_docks_available": docks})
        main(["stream", f"{land.folder}/station_status_feed", storage.root])
        main(["follow", storage.root, "report"])
        assert values(live_marts.report.read(), "station_status") == [expected_status]
    main(["follow", storage.root, "current"])
    assert values(live_marts.current.read(), "fetched_at", "rows_seen") == [
        (at("03:40"), 2)
    ]


def test_list_query_and_load(spark, storage, data_dir, tmp_path, capsys):
    main(["list"])
    assert "dash_status_counts" in capsys.readouterr().out
    main(
        ["query", "dash_status_counts", data_dir, "--output", str(tmp_path / "counts")]
    )
    main(["load", str(tmp_path / "counts"), storage.root, "counts"])
    assert "generic load: loaded, 3 rows" in capsys.readouterr().out
