from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docklens.sources.tables import DailyTable, Table, VersionedTable
from tests.builders import at, make_df, values

COLUMNS = "id string, t timestamp_ntz, v int"


@pytest.fixture
def daily(spark, tmp_path):
    return DailyTable(spark, str(tmp_path / "daily"), ["id", "t"], time="t")


@pytest.fixture
def whole(spark, tmp_path):
    return Table(spark, str(tmp_path / "whole"), ["id"])


def list_data_files(table: Table) -> set[Path]:
    return set(Path(table.path).rglob("*.parquet"))


def test_missing_table(daily):
    assert not daily.exists()
    assert daily.high_water_mark() is None
    with pytest.raises(FileNotFoundError):
        daily.read()


def test_empty_table_preserves_schema(daily):
    assert daily.replace(make_df(COLUMNS, [])).rows == 0
    assert daily.read().columns == ["id", "t", "v"]
    assert daily.read().count() == 0
    assert daily.high_water_mark() is None


def test_replace_drops_old_partitions_and_columns_in_dynamic_overwrite_mode(
    daily, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    daily.replace(make_df(COLUMNS, [("a", at("01:00"), 1)]))
    daily.replace(make_df("id string, t timestamp_ntz", [("b", at("01:00", day=1))]))
    assert values(daily.read()) == [("b", at("01:00", day=1))]


def test_failed_replace_preserves_existing_rows(whole):
    whole.replace(make_df("id int", [(1,)]))
    with pytest.raises(Exception, match="on purpose"):
        whole.replace(
            whole.read().withColumn("v", F.raise_error("on purpose").cast("int"))
        )
    assert values(whole.read()) == [(1,)]


def test_failed_full_refresh_preserves_existing_partitions(daily):
    daily.replace(make_df(COLUMNS, [("a", at("01:00"), 1)]))
    with pytest.raises(Exception, match="on purpose"):
        daily.replace(
            daily.read().withColumn("v", F.raise_error("on purpose").cast("int"))
        )
    assert values(daily.read()) == [("a", at("01:00"), 1)]


def test_repartitioning_limits_file_count_without_aqe(daily, configure):
    configure("spark.sql.adaptive.enabled", "false")
    df = make_df(
        COLUMNS, [(str(n), at("01:00", day=n % 6), n) for n in range(600)]
    ).repartition("id")
    daily.replace(daily.gathered(df))
    assert len(list_data_files(daily)) < 6 + 8


def test_replace_supports_self_overwrite_and_empty_input(whole):
    whole.replace(make_df("id int", [(2,), (3,), (1,)]).coalesce(1))
    assert whole.replace(whole.read().selectExpr("-id AS id"), lowest=F.min("id")) == (
        3,
        -3,
    )
    assert [
        pq.ParquetFile(path).read()["id"].to_pylist() for path in list_data_files(whole)
    ] == [[-3, -2, -1]]
    whole.replace(whole.read().filter("id > 0"))
    assert values(whole.read(), "id") == []


def test_replace_rejects_directory_with_unrelated_files(daily):
    notes_path = Path(daily.path, "notes.txt")
    notes_path.parent.mkdir()
    notes_path.write_text("not a table")
    with pytest.raises(FileExistsError, match="notes.txt"):
        daily.replace(make_df(COLUMNS, [("a", at("01:00"), 1)]))
    assert notes_path.exists()


def test_repartitioning_writes_one_file_per_small_partition(daily, many_tasks):
    df = make_df(
        COLUMNS, [(str(n), at("01:00", day=n % 6), n) for n in range(120)]
    ).repartition("id")
    daily.replace(daily.gathered(df))
    assert len(list_data_files(daily)) == 6
    assert daily.gathered(df, ["2025-01-01"]) is df


def test_append_allows_new_columns_but_rejects_type_changes(daily):
    daily.append(make_df(COLUMNS, [("a", at("01:00"), 1)]))
    daily.append(
        make_df("id string, t timestamp_ntz, `w.x` double", [("b", at("02:00"), 0.5)])
    )
    assert values(daily.read()) == [
        ("a", at("01:00"), 1, None),
        ("b", at("02:00"), None, 0.5),
    ]
    with pytest.raises(TypeError, match="v:int"):
        daily.append(make_df("id string, t timestamp_ntz, v string", []))


def test_each_file_is_sorted_by_key(spark, tmp_path):
    table = DailyTable(
        spark, str(tmp_path / "split"), ["id", "t"], time="t", split_by=["side"]
    )
    rows = [
        (str(n * 7 % 23), at(f"{n * 5 % 24:02}:00", day=n % 2), "ab"[n % 3 % 2])
        for n in range(200)
    ]
    assert (
        table.replace(make_df("id string, t timestamp_ntz, side string", rows)).rows
        == 200
    )
    for path in list_data_files(table):
        keys = [
            (row["id"], row["t"]) for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert keys == sorted(keys)


def test_upsert_rewrites_only_affected_partitions(daily):
    daily.replace(
        make_df(
            COLUMNS,
            [("a", at("01:00"), 1), ("a", at("01:00", 1), 2), ("b", at("01:00", 1), 3)],
        )
    )
    initial_files = list_data_files(daily)
    for _ in range(2):
        daily.upsert(
            make_df(COLUMNS, [("a", at("01:00", 1), 20), ("c", at("01:00", 2), 4)]),
            ["id", "t"],
        )
    assert values(daily.read(), "id", "v") == [("a", 1), ("a", 20), ("b", 3), ("c", 4)]
    assert {path.parent.name for path in initial_files & list_data_files(daily)} == {
        "partition_day=2025-01-01"
    }


def test_read_from_prunes_older_partitions(daily):
    times = ("01:00", "05:00:00.000001")
    daily.replace(
        make_df(
            COLUMNS, [("a", at(time, day), day) for day in range(3) for time in times]
        )
    )
    assert daily.high_water_mark() == at("05:00:00.000001", day=2)
    recent_df = daily.read_from(at("02:00", day=2))
    assert recent_df.count() == 1
    assert all("2025-01-03" in path for path in recent_df.inputFiles())


def test_versioned_table_compacts_only_after_changes_accumulate(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "versioned"), ["id"], version="v")
    table.upsert(make_df("id int, v int", [(n, 0) for n in range(10)]))
    initial_files = list_data_files(table)
    for _ in range(2):
        table.upsert(make_df("id int, v int", [(4, 1), (10, 1)]))
    assert values(table.read()) == [(n, int(n in (4, 10))) for n in range(11)]
    assert initial_files < list_data_files(table)

    table.upsert(make_df("id int, v int", [(n, 2) for n in range(11)]))
    assert values(table.read()) == [(n, 2) for n in range(11)]
    assert (
        sum(pq.ParquetFile(path).metadata.num_rows for path in list_data_files(table))
        == 11
    )


@pytest.mark.parametrize("name", ["", "..", "../marts", "a/b", "*"])
def test_rejects_unsafe_table_names(storage, name):
    with pytest.raises(ValueError, match="not a table name"):
        storage.table("warehouse", name)
