"""Test that a hot key holding half of all rows gives correct results without partition skew."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from rare_events.llm.groups import (
    look_up,
    uniform_draw,
    with_group_aggregates,
    with_offsets,
)

NUM_ROWS = 8000
pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def rows(spark):
    return spark.range(NUM_ROWS).selectExpr(
        "id", "if(id % 2 = 0, -1, id % 1001) AS key"
    )


def collect_and_check_distribution(df):
    actual = df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(actual.id) == list(range(NUM_ROWS))
    assert actual.task.value_counts().max() < 0.35 * NUM_ROWS
    return actual


def test_look_up(spark, rows):
    lookup_df = spark.range(-1, 500).selectExpr("id AS key", "id * 2 AS twice")
    actual = collect_and_check_distribution(look_up(rows, lookup_df, "key", "id"))
    assert actual.twice.equals((actual.key * 2).where(actual.key < 500))


def test_group_aggregates(rows):
    actual = collect_and_check_distribution(
        with_group_aggregates(rows, "key", "id", total=(F.sum, "id"))
    )
    assert (actual.total == actual.groupby("key").id.transform("sum")).all()


def test_offsets(rows):
    offsets_df = with_offsets(rows, "key", uniform_draw("id"), col("id"), col("id"))
    actual = collect_and_check_distribution(
        offsets_df.withColumn("draw", uniform_draw("id"))
    ).sort_values("draw")
    assert (actual.offset == actual.groupby("key").id.cumsum() - actual.id).all()
