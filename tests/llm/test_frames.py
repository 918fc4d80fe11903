import pytest
from pyspark.sql import functions as F

from docklens.llm.frames import attach
from docklens.session import BROADCAST_BYTES, ROWS_PER_TASK
from tests.llm.corpora import make_df


@pytest.fixture
def lopsided(spark, configure):
    """Return skewed rows (half with key 0, one null key) and a lookup of keys 0-49 too large to broadcast."""
    configure(BROADCAST_BYTES.key, "0")
    configure(ROWS_PER_TASK.key, "200")
    skewed_df = spark.range(4_000).selectExpr(
        "id", "int(if(id % 2 = 0, 0, nullif(id, 1))) AS key", "'own' AS salt"
    )
    return skewed_df, make_df(
        [(key, key + 100) for key in range(50)], "key bigint, fact bigint"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(lopsided, how):
    skewed_df, lookup_df = lopsided
    expected_df = skewed_df.join(lookup_df, "key", how).select(
        "id", "key", "salt", "fact"
    )
    salted_df = attach(skewed_df, F.col("key"), lookup_df, how, salt_by="id")
    assert (salted_df.columns, sorted(salted_df.collect())) == (
        expected_df.columns,
        sorted(expected_df.collect()),
    )


def test_salting_distributes_hot_key_across_partitions(lopsided, many_tasks):
    skewed_df, lookup_df = lopsided
    joined_df = attach(skewed_df, F.col("key"), lookup_df, salt_by="id")
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 1.5 * min(
        partition_sizes
    )
