"""Test the physical plan properties that the jobs rely on at scale."""

import re
from types import SimpleNamespace

import pytest

from docklens.dashboard.queries import dash_status_counts
from docklens.plans.marts import build_dimension, build_fact, report_rows
from docklens.plans.models import build_hourly_fact, build_regional_report
from docklens.queries import named_queries
from docklens.runtime import shared_folder
from docklens.session import BROADCAST_BYTES
from docklens.sources.datasets import read_status
from tests.builders import at, make_info_df, listing, make_poll, status_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_fact_reads_five_columns_and_partially_aggregates_before_single_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(build_hourly_fact(read_status(spark, data_dir)))
    assert re.search(r"ReadSchema: struct<(.*)>", plan).group(1).count(":") == 5
    assert "partial_avg" in plan
    assert plan.count("hashpartitioning") == 1


def test_hour_filter_is_pushed_down_to_scan(spark, data_dir, plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(fetched_at",
        plan_of(dash_status_counts(spark, data_dir)),
    )


def test_dimension_is_broadcast_only_below_threshold(
    spark, data_dir, plan_of, configure
):
    assert "BroadcastHashJoin" in plan_of(build_regional_report(spark, data_dir))
    configure("spark.sql.autoBroadcastJoinThreshold", "100")
    assert "Broadcast" not in plan_of(build_regional_report(spark, data_dir))


@pytest.mark.parametrize(
    "name", ["station_daily_flows", "time_weighted_availability", "service_outages"]
)
def test_unskewed_readings_are_shuffled_and_sorted_once(spark, data_dir, plan_of, name):
    operators = re.findall(
        r"^\(\d+\) (\w+)", plan_of(named_queries()[name](spark, data_dir)), re.MULTILINE
    )
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)


def test_surrogate_key_is_computed_after_last_shuffle(
    spark, data_dir, storage, plan_of
):
    plan = plan_of(
        storage.fact.gathered(build_hourly_fact(read_status(spark, data_dir)))
    )
    assert plan.index("md5") > plan.rindex("hashpartitioning")


def test_stored_report_avoids_shuffle_when_dimension_is_broadcast(
    storage, plan_of, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    build_dimension(storage, make_info_df(listing()))
    build_fact(storage, status_rows(make_poll(at("01:00"))))
    assert "hashpartitioning" not in plan_of(report_rows(storage, storage.fact.read()))
    configure(BROADCAST_BYTES.key, "10")
    assert "Broadcast" not in plan_of(report_rows(storage, storage.fact.read()))


@pytest.mark.parametrize(
    "name",
    [
        "station_neighbours",
        "nearby_alternatives",
        "nearest_full_stations",
        "rpt_point_in_time",
    ],
)
def test_distance_and_as_of_joins_avoid_cartesian_products(
    spark, data_dir, plan_of, name
):
    assert not re.search(
        "Cartesian|NestedLoop", plan_of(named_queries()[name](spark, data_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "feed_schema_drift",
        "encode_nested_columns",
        "network_health_trend",
        "service_outages",
    ],
)
def test_plan_has_no_python_udfs_or_single_partition_exchanges(
    spark, data_dir, plan_of, name
):
    assert not re.search(
        "Python|Pandas|SinglePartition", plan_of(named_queries()[name](spark, data_dir))
    )


@pytest.mark.parametrize(
    "name",
    ["dash_time_selector", "station_coverage_audit", "vehicle_type_availability"],
)
def test_status_table_is_scanned_once(spark, data_dir, plan_of, monkeypatch, name):
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def capture_plan_and_checkpoint(df):
        plans.append(plan_of(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", capture_plan_and_checkpoint)
    plans.append(plan_of(named_queries()[name](spark, data_dir)))
    assert len(re.findall(r"Location: .*raw_station_status", "".join(plans))) == 1


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))
