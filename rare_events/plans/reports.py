"""Report builders and writers shared by the model training and archive jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, struct

from rare_events.functions.numeric import predicted_class
from rare_events.operators import explain
from rare_events.operators.comparison import round_metrics
from rare_events.operators.metrics import classification_report
from rare_events.plans.collisions import TOP_N_VARIABLES
from rare_events.sources.sinks import model_slug, write_report

PROBABILITY_COLUMN = "predicted_proba_fatal"

# The keys of `best_params` in a metrics record.
PARAMETER_KEYS = {
    "c": "clf__C",
    "max_depth": "clf__max_depth",
    "min_samples_leaf": "clf__min_samples_leaf",
    "n_estimators": "clf__n_estimators",
}

# Column headers for the CSV reports.
_COEFFICIENT_HEADERS = {
    "feature": "Feature",
    "coefficient": "Coefficient",
    "odds_ratio": "Odds_Ratio",
    "abs_log_odds": "Abs_Log_Odds",
}
_INFLUENCE_HEADERS = {
    "variable": "Parent_Category",
    "max_influence": "Max_Influence",
    "driver_feature": "Driver_Feature",
}
_IMPORTANCE_HEADERS = {
    "importance_rank": "importance_rank",
    "variable": "original_feature",
    "importance": "importance",
}
_COMPARISON_HEADERS = {
    "model": "Model",
    "accuracy": "Accuracy",
    "recall": "Recall (Fatal)",
    "roc_auc": "ROC AUC",
}


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add `predicted_proba_fatal` and `predicted_class` columns derived from `score`."""
    score = col("score")
    return scored_df.withColumns(
        {PROBABILITY_COLUMN: score, "predicted_class": predicted_class(score)}
    )


def build_metrics_records(
    metrics_df: DataFrame,
    group_cols: Sequence[str],
    parameters: dict[str, Column],
    cv_recall: Column,
) -> DataFrame:
    """Build metrics file records from `binary_metrics` rows that have a `model` column."""
    best_params = (
        value.alias(PARAMETER_KEYS[name]) for name, value in parameters.items()
    )
    return metrics_df.select(
        *group_cols,
        "model",
        struct(*best_params).alias("best_params"),
        cv_recall.alias("best_cv_recall"),
        col("accuracy").alias("test_accuracy"),
        col("recall").alias("test_recall_fatal"),
        col("roc_auc").alias("test_roc_auc"),
        col("n_rows").alias("test_rows"),
    )


def write_classification_report(
    scored_df: DataFrame, output_dir: str, model_name: str
) -> None:
    """Write `classification_report_<model>`: precision, recall, F1 and support per class."""
    report = classification_report(scored_df, [])
    path = f"{output_dir}/classification_report_{model_slug(model_name)}"
    write_report(report, path, ["report_line"], {name: name for name in report.columns})


def write_lasso_reports(coefficients: DataFrame, output_dir: str) -> None:
    """Write the non-zero coefficients and the largest per variable, by descending magnitude."""
    write_report(
        explain.with_odds_ratios(explain.active_coefficients(coefficients)),
        f"{output_dir}/lasso_detailed_coefficients",
        [desc("abs_log_odds"), "feature"],
        _COEFFICIENT_HEADERS,
    )
    write_report(
        explain.influence_by_variable(coefficients, []),
        f"{output_dir}/lasso_aggregated_influence",
        [desc("max_influence"), "variable"],
        _INFLUENCE_HEADERS,
    )


def write_importance_report(importances: DataFrame, output_dir: str) -> None:
    """Write `feature_importance`: the forest's most important variables, in rank order."""
    top_df = explain.top_variables(
        explain.importance_by_variable(importances, []), [], TOP_N_VARIABLES
    )
    write_report(
        top_df,
        f"{output_dir}/feature_importance",
        ["importance_rank"],
        _IMPORTANCE_HEADERS,
    )


def write_comparison(
    comparison: DataFrame, group_cols: Sequence[str], output_dir: str
) -> None:
    """Write `final_model_comparison`: baselines, then models, rounded to four decimal places."""
    write_report(
        round_metrics(comparison),
        f"{output_dir}/final_model_comparison",
        [*group_cols, "model_no"],
        {name: name for name in group_cols} | _COMPARISON_HEADERS,
    )
