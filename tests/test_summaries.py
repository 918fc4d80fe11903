"""Test that approximate results match exact results within their stated error bounds."""

import pandas as pd
import pytest

from docklens.analytics import queries
from docklens.statements import load_statement
from tests.compare import assert_same_table, run_sql


@pytest.fixture(scope="module")
def status(data_dir):
    return pd.read_parquet(f"{data_dir}/raw_station_status.parquet")


def assert_quantiles(result_df, groups, count_column, quantiles, tolerance):
    rows_by_key = {tuple(row[:2]): row for row in result_df.collect()}
    assert len(rows_by_key) == groups.ngroups
    for key, group in groups:
        assert rows_by_key[key][count_column] == len(group)
        group_values = group.to_numpy()
        for column, quantile in quantiles.items():
            assert rows_by_key[key][column] in group_values
            assert (
                group_values < rows_by_key[key][column]
            ).mean() <= quantile + tolerance
            assert (
                group_values <= rows_by_key[key][column]
            ).mean() >= quantile - tolerance


def test_vehicle_counts_match_reference_sql_without_broadcast(
    spark, data_dir, configure
):
    configure("spark.docklens.broadcastBytes", "0")
    expected = run_sql(load_statement("vehicle_type_availability"), data_dir)
    assert_same_table(queries.vehicle_type_availability(spark, data_dir), expected)
