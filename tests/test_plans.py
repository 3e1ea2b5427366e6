"""Test that physical plans are suitable for large, skewed tables."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from rare_events.cli import get_jobs
from rare_events.plans import preparation, scores
from rare_events.sources.tables import read_table
from tests import support

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def plan(spark, capsys):
    def get_physical_plan(df) -> str:
        with support.settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def small_skew_limits(spark):
    with support.settings(
        spark,
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        },
    ):
        yield


def test_model_table_prunes_columns_and_shuffles_twice(spark, small_dir, plan):
    plan_text = plan(preparation.read_model_table(spark, small_dir)[0])
    assert (
        plan_text.count("Exchange hashpartitioning") == 2 and "partial_avg" in plan_text
    )
    for unused_column in (
        "generic_make_model",
        "lsoa_of",
        "casualty_severity",
        "historic",
    ):
        assert unused_column not in plan_text


def test_score_filters_are_pushed_down(spark, small_dir, plan):
    plan_text = plan(get_jobs()["classification_report"](spark, small_dir))
    assert "GreaterThanOrEqual(score,0.0)" in plan_text
    assert (
        "ReadSchema: struct<collision_index:string,collision_severity:int>" in plan_text
    )


@pytest.mark.parametrize(
    "name", ["stratified_folds", "balanced_weights", "time_features"]
)
def test_row_wise_jobs_do_not_shuffle(spark, small_dir, plan, name):
    assert "Exchange" not in plan(get_jobs()[name](spark, small_dir))


@pytest.mark.parametrize("name", ["top_risk_per_force", "importance_top_variables"])
def test_top_k_jobs_apply_group_limit_before_shuffle(spark, small_dir, plan, name):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial", plan(get_jobs()[name](spark, small_dir))
    )


@pytest.mark.parametrize(
    "name",
    """
    roc_curve risk_deciles threshold_sweep recall_by_road_user candidate_ranking csv_type_inference
    coefficient_stability encoded_feature_names linear_design_matrix fold_preprocessing_state
    fatality_by_level score_contributions model_table_refresh csv_folder_validation
    """.split(),
)
def test_plan_has_no_forced_broadcast_cross_join_or_python_udf(
    spark, small_dir, plan, name
):
    plan_text = plan(get_jobs()[name](spark, small_dir))
    assert not re.search("Broadcast|Cartesian|EvalPython|InArrow|InPandas", plan_text)


def test_aqe_skew_join_splits_hot_update_keys(
    spark, small_dir, plan, small_skew_limits
):
    skewed_updates_df = (
        read_table(spark, small_dir, "collision_update")
        .selectExpr(
            "*", "explode(sequence(1, if(update_id % 50 = 0, 20000, 10))) AS copy"
        )
        .repartition(6)
    )
    child_dfs = (read_table(spark, small_dir, name) for name in ("casualty", "vehicle"))
    model_df, _ = preparation.build_model_table_from_updates(
        skewed_updates_df, *child_dfs
    )
    assert model_df.toArrow().num_rows == skewed_updates_df.count() > 20_000
    assert "skew=true" in plan(model_df)


def test_skewed_run_id_is_distributed_across_partitions(spark, small_dir):
    skewed_df = spark.range(40_000).selectExpr(
        "id", "if(id % 10 = 0, 2L, 1L) AS run_id"
    )
    joined_df = scores.with_priors(
        skewed_df, read_table(spark, small_dir, "analysis_run"), "id"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 20_000
