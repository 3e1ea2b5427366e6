"""Explain archived analysis runs and score collisions with the latest archived lasso."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, min_by

from rare_events.functions.levels import parent_feature
from rare_events.functions.numeric import logistic
from rare_events.operators import explain, selection
from rare_events.operators.columns import VariableRoles
from rare_events.operators.joins import salted_join
from rare_events.operators.linear_scoring import LinearModel
from rare_events.operators.ordering import with_row_number
from rare_events.plans.collisions import KEY, TOP_N_VARIABLES
from rare_events.plans.preparation import read_model_table
from rare_events.plans.reports import PROBABILITY_COLUMN
from rare_events.sources.sinks import write_table
from rare_events.sources.tables import read_table
from rare_events.workspace import new_shared_path

RUN_KEYS = ["run_id"]


class ArchivedLasso(NamedTuple):
    """An archived run's lasso. If the archive is empty, `run_id` is None and no rows are scored."""

    run_id: int | None
    model: LinearModel

    def score(self, df: DataFrame, roles: VariableRoles, key: str) -> DataFrame:
        """Add the `run_id`, fatal probability and predicted class. `key` must be unique."""
        log_odds = col("log_odds")
        return self.model.with_log_odds(self._scorable(df), roles, key).withColumns(
            {
                "run_id": lit(self.run_id).cast("long"),
                PROBABILITY_COLUMN: logistic(log_odds),
                "predicted_class": (log_odds > 0).cast("int"),
            }
        )

    def reasons(
        self, df: DataFrame, roles: VariableRoles, key: str, k: int
    ) -> DataFrame:
        """Return the top `k` risk-increasing features for each row predicted fatal."""
        return self.model.top_reasons(self._scorable(df), roles, key, k)

    def _scorable(self, df: DataFrame) -> DataFrame:
        return df.filter(lit(self.run_id is not None))


def read_latest_lasso(spark: SparkSession, data_dir: str) -> ArchivedLasso:
    """Read the lasso of the most recently finished run, breaking ties by highest `run_id`."""
    runs_df = read_table(spark, data_dir, "analysis_run")
    sorted_runs_df = runs_df.orderBy(desc("finished_at"), desc("run_id"))
    run_id, intercept = sorted_runs_df.select("run_id", "intercept").first() or (
        None,
        0.0,
    )
    features_df = read_table(spark, data_dir, "run_feature").filter(
        col("run_id") == lit(run_id)
    )
    return ArchivedLasso(run_id, LinearModel(intercept, features_df))


def _read_features_with_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived features and add each one's source `variable`.

    The archive stores only encoded names, so variables are resolved from the run's feature lists.
    """
    variable_lists = col("numeric_features"), col("categorical_features")
    features_df, runs_df = (
        read_table(spark, data_dir, name) for name in ("run_feature", "analysis_run")
    )
    joined_df = salted_join(features_df, runs_df, RUN_KEYS, "slot", "left")
    return joined_df.withColumn(
        "variable", parent_feature(col("feature"), *variable_lists)
    )


def odds_ratio_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every archived lasso's non-zero coefficients, with their odds ratios."""
    features_df = read_table(spark, data_dir, "run_feature")
    active_df = explain.active_coefficients(
        features_df.select(*RUN_KEYS, "slot", "feature", "coefficient")
    )
    order_by = [desc("abs_log_odds"), "feature", "slot"]
    return with_row_number(
        explain.with_odds_ratios(active_df), RUN_KEYS, order_by, "strength_rank"
    )


def influence_by_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every archived lasso's variables by their strongest coefficient."""
    influence_df = explain.influence_by_variable(
        _read_features_with_variables(spark, data_dir), RUN_KEYS
    )
    ranked_df = with_row_number(
        influence_df, RUN_KEYS, [desc("max_influence"), "variable"], "influence_rank"
    )
    return ranked_df.withColumnRenamed("variable", "parent_category")


def importance_top_variables(
    spark: SparkSession, data_dir: str, k: int = TOP_N_VARIABLES
) -> DataFrame:
    """Sum every archived forest's feature importances per variable and keep the top `k`."""
    importance_df = explain.importance_by_variable(
        _read_features_with_variables(spark, data_dir), RUN_KEYS
    )
    top_df = explain.top_variables(importance_df, RUN_KEYS, k)
    return top_df.withColumnRenamed("variable", "original_feature")


def coefficient_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often, and with which sign, the archived lassos select each feature.

    Duplicate feature names within a run are deduplicated by keeping the lowest slot.
    """
    first_slot_aggs = (
        min_by(name, "slot").alias(name) for name in ("coefficient", "importance")
    )
    features_df = (
        read_table(spark, data_dir, "run_feature")
        .groupBy(*RUN_KEYS, "feature")
        .agg(*first_slot_aggs)
    )
    return explain.coefficient_stability(features_df)


def candidate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank archived search candidates by mean fold recall and flag the best in each search."""
    candidates_df = read_table(spark, data_dir, "search_candidate")
    keys = ["run_id", "model", "candidate_no"]
    summary_df = selection.summarise_folds(candidates_df, "fold_recalls")
    ranked_df = selection.rank_candidates(
        summary_df.select(*keys, "mean", "worst", "best"), keys[:2], keys[2]
    )
    return ranked_df.toDF(
        *keys, "mean_recall", "worst_recall", "best_recall", "recall_rank", "chosen"
    )


def stored_lasso_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every collision with the latest archived lasso and write `lasso_scores`."""
    output_dir = output_dir or new_shared_path(spark, "stored_lasso_scoring")
    scored_df = read_latest_lasso(spark, data_dir).score(
        *read_model_table(spark, data_dir), KEY
    )
    output_df = scored_df.select(KEY, "run_id", PROBABILITY_COLUMN, "predicted_class")
    return write_table(output_df, f"{output_dir}/lasso_scores")


def score_contributions(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top `k` risk-increasing features per collision the latest lasso predicts fatal."""
    return read_latest_lasso(spark, data_dir).reasons(
        *read_model_table(spark, data_dir), KEY, k
    )


JOBS = (
    odds_ratio_table,
    influence_by_variable,
    importance_top_variables,
    coefficient_stability,
    candidate_ranking,
    stored_lasso_scoring,
    score_contributions,
)
