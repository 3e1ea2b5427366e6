"""Evaluate archived models from their score log once collision outcomes are known.

A logged score is usable if it is in [0, 1] and its key matches a collision. Duplicate scores are
included unless a job says otherwise. The log is heavily skewed towards a few long-lived models,
so no job here sorts or collects one model's rows in a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, max_by, when

from rare_events.frames import union_all
from rare_events.functions.levels import format_level
from rare_events.functions.numeric import is_probability, predicted_class, safe_divide
from rare_events.operators import auc_test, curves, metrics, selection
from rare_events.operators.bootstrap import bootstrap_intervals
from rare_events.operators.comparison import compare_models, stratified_baseline
from rare_events.operators.joins import salted_join
from rare_events.operators.ordering import top_k_per_group
from rare_events.plans import collisions, reports
from rare_events.plans.collisions import (
    FATAL_COLUMN_ALIASES,
    FOREST_NAME,
    KEY,
    LASSO_NAME,
    YEAR,
    is_fatal,
)
from rare_events.sources.sinks import write_per_model
from rare_events.sources.tables import read_table
from rare_events.workspace import checkpoint, new_shared_path

MODEL_KEY_COLUMNS = ["run_id", "model"]
SWEEP_PERCENTS = range(5, 100, 5)
RECALL_TARGET_PERCENTS = (50, 80, 90, 95)


def read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the score log rows that have a valid score and a non-null key."""
    score_log = read_table(spark, data_dir, "score_log")
    return score_log.filter(is_probability(col("score")) & col(KEY).isNotNull())


def _read_outcomes(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    collision = read_table(spark, data_dir, "collision")
    return collision.select(KEY, is_fatal().alias("actual"), *extra_cols)


def scored_outcomes(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Join valid scores to their collision's `actual` outcome and any `extra_cols`."""
    return read_valid_scores(spark, data_dir).join(
        _read_outcomes(spark, data_dir, *extra_cols), KEY
    )


def read_paired_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest `lasso` and `forest` scores per run and collision scored by both."""

    def get_latest_score(model_name: str):
        return max_by("score", when(col("model") == model_name, col("score_id")))

    return (
        read_valid_scores(spark, data_dir)
        .filter(col("model").isin(LASSO_NAME, FOREST_NAME))
        .groupBy("run_id", KEY)
        .agg(
            get_latest_score(LASSO_NAME).alias("lasso"),
            get_latest_score(FOREST_NAME).alias("forest"),
        )
        .dropna(subset=["lasso", "forest"])
        .join(_read_outcomes(spark, data_dir), KEY)
    )


def with_priors(
    df: DataFrame, runs: DataFrame, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Add each run's training fatal rate as `prior`, salting the join to handle `run_id` skew."""
    priors = runs.select(
        "run_id", (col("train_fatal") / col("train_rows")).alias("prior")
    )
    return salted_join(df, priors, ["run_id"], salt_by, how)


def evaluate_scored_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each archived model's metrics and best parameters to `metrics/metrics_<model>`."""
    output_dir = output_dir or new_shared_path(spark, "evaluate_scored_runs")
    candidates = read_table(spark, data_dir, "search_candidate")
    cv_summary = selection.summarise_folds(candidates, "fold_recalls")
    best_candidates = selection.select_best_candidates(
        cv_summary, MODEL_KEY_COLUMNS, "candidate_no"
    )
    metrics_df = metrics.binary_metrics(
        scored_outcomes(spark, data_dir), MODEL_KEY_COLUMNS
    )
    parameters = {name: col("params")[name] for name in reports.PARAMETER_KEYS}
    records = reports.build_metrics_records(
        metrics_df.join(best_candidates, MODEL_KEY_COLUMNS, "left"),
        ["run_id"],
        parameters,
        col("mean"),
    )
    return write_per_model(records, output_dir, "metrics", "json").select(
        *MODEL_KEY_COLUMNS,
        "test_rows",
        "test_accuracy",
        "test_recall_fatal",
        "test_roc_auc",
        "best_cv_recall",
        *(
            col("best_params")[key].alias(f"best_{name}")
            for name, key in reports.PARAMETER_KEYS.items()
        ),
    )


def predictions_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each model's predictions and outcomes to `predictions/predictions_<model>` as CSV."""
    output_dir = output_dir or new_shared_path(spark, "predictions_export")
    predictions = reports.with_prediction(scored_outcomes(spark, data_dir)).select(
        *MODEL_KEY_COLUMNS, KEY, "actual", "predicted_class", reports.PROBABILITY_COLUMN
    )
    return write_per_model(predictions, output_dir, "predictions", "csv")


def final_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = collisions.BASELINE_SEED,
) -> DataFrame:
    """Compare each archived run's two models with both baselines on the same collisions.

    Writes the rounded `final_model_comparison` and returns one unrounded row per run.
    """
    output_dir = output_dir or new_shared_path(spark, "final_comparison")
    runs = read_table(spark, data_dir, "analysis_run")
    paired_scores = checkpoint(
        with_priors(read_paired_scores(spark, data_dir), runs, KEY)
    )
    scores_by_model = {
        LASSO_NAME: paired_scores.withColumnRenamed("lasso", "score"),
        FOREST_NAME: paired_scores.withColumnRenamed("forest", "score"),
    }
    baseline_scores = stratified_baseline(
        paired_scores, ["run_id", KEY], col("prior"), seed
    )
    comparison = checkpoint(
        compare_models(baseline_scores, scores_by_model, ["run_id"])
    )
    reports.write_comparison(comparison, ["run_id"], output_dir)

    metric_exprs = (
        F.max(when(col("model_no") == model_no, col(metric))).alias(
            f"{model_name}_{suffix}"
        )
        for model_no, model_name in enumerate(
            ("majority", "random", "lasso", "forest"), start=1
        )
        for metric, suffix in (
            ("accuracy", "accuracy"),
            ("recall", "recall"),
            ("roc_auc", "auc"),
        )
    )
    count_exprs = F.max("n_rows").alias("test_rows"), F.max("n_positive").alias(
        "test_fatal"
    )
    run_metrics = comparison.groupBy("run_id").agg(*count_exprs, *metric_exprs)
    return run_metrics.drop("majority_recall", "majority_auc")


def paired_auc_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired significance test on the ROC AUC of each run's lasso and forest."""
    results = auc_test.paired_auc_test(
        read_paired_scores(spark, data_dir), ["run_id"], "lasso", "forest"
    )
    return results.withColumnsRenamed(FATAL_COLUMN_ALIASES)


def prior_corrected_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate score messages and apply prior correction to undo class weighting."""
    score, prior = col("score"), col("prior")
    valid_score = when(is_probability(score), score).alias("score")
    messages = read_table(spark, data_dir, "score_log").select(
        "score_id", *MODEL_KEY_COLUMNS, KEY, valid_score
    )
    runs = read_table(spark, data_dir, "analysis_run")
    corrected_score = score * prior / (score * prior + (1 - score) * (1 - prior))
    return with_priors(messages.distinct(), runs, "score_id", "left").select(
        *messages.columns, prior, corrected_score.alias("corrected_score")
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class and model, with their averages."""
    return metrics.classification_report(
        scored_outcomes(spark, data_dir), MODEL_KEY_COLUMNS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, with one point per distinct score."""
    return curves.roc_curve(scored_outcomes(spark, data_dir), MODEL_KEY_COLUMNS)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's average precision and base rate."""
    summary = curves.average_precision(
        scored_outcomes(spark, data_dir), MODEL_KEY_COLUMNS
    )
    return summary.withColumnsRenamed(FATAL_COLUMN_ALIASES)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.0025 without ranking its rows."""
    estimates = curves.approx_roc_auc(
        scored_outcomes(spark, data_dir), MODEL_KEY_COLUMNS
    )
    return estimates.withColumnsRenamed(FATAL_COLUMN_ALIASES)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fatal recall against false positives at thresholds from 5% to 95%."""
    sweep = curves.threshold_sweep(
        scored_outcomes(spark, data_dir), MODEL_KEY_COLUMNS, SWEEP_PERCENTS
    )
    return sweep.withColumnsRenamed(FATAL_COLUMN_ALIASES)


def threshold_for_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest thresholds that achieve 50, 80, 90 and 95% fatal recall."""
    scored_df = scored_outcomes(spark, data_dir)
    thresholds = curves.threshold_for_recall(
        scored_df, MODEL_KEY_COLUMNS, RECALL_TARGET_PERCENTS
    )
    return thresholds.withColumnsRenamed(FATAL_COLUMN_ALIASES)


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed rates per bin to show miscalibration from class weighting."""
    bins = curves.calibration_bins(scored_outcomes(spark, data_dir), MODEL_KEY_COLUMNS)
    return bins.withColumnsRenamed(FATAL_COLUMN_ALIASES)


def risk_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each model's rows into risk deciles and report the share of fatal rows captured."""
    deciles = curves.risk_deciles(
        scored_outcomes(spark, data_dir), MODEL_KEY_COLUMNS, "score_id"
    )
    return deciles.withColumnsRenamed(FATAL_COLUMN_ALIASES)


def bootstrap_metric_intervals(
    spark: SparkSession,
    data_dir: str,
    seed: int = collisions.SEED,
    resamples: int = 200,
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each model's fatal recall and ROC AUC."""
    intervals = bootstrap_intervals(
        scored_outcomes(spark, data_dir), MODEL_KEY_COLUMNS, resamples, seed
    )
    return intervals.replace(FATAL_COLUMN_ALIASES, subset=["metric"])


def metrics_by_year_and_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics per collision year and per police force to detect drift."""
    source_cols = {"year": YEAR, "force": "police_force"}
    scored_df = scored_outcomes(spark, data_dir, *source_cols.values())
    slice_exprs = [
        format_level(col(source_col), scored_df.schema[source_col].dataType).alias(name)
        for name, source_col in source_cols.items()
    ]
    sliced_df = scored_df.unpivot(
        [*MODEL_KEY_COLUMNS, "actual", "score"],
        slice_exprs,
        "slice_name",
        "slice_value",
    )
    metrics_df = metrics.binary_metrics(
        sliced_df, [*MODEL_KEY_COLUMNS, "slice_name", "slice_value"]
    )
    return metrics_df.withColumnsRenamed(FATAL_COLUMN_ALIASES)


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct collisions on which each run's lasso and forest agree and disagree."""
    class_exprs = (
        predicted_class(col(name)).alias(f"{name}_class")
        for name in ("lasso", "forest")
    )
    return (
        read_paired_scores(spark, data_dir)
        .groupBy("run_id", "actual", *class_exprs)
        .agg(
            count("*").alias("n_collisions"),
            avg(F.abs(col("lasso") - col("forest"))).alias("mean_score_gap"),
        )
    )


def top_risk_per_force(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """List the `k` top-scoring non-fatal collisions (near misses) per model and police force."""
    outcomes = _read_outcomes(spark, data_dir, "police_force", "collision_severity")
    max_scores = (
        read_valid_scores(spark, data_dir)
        .groupBy(*MODEL_KEY_COLUMNS, KEY)
        .agg(F.max("score").alias("score"))
        .join(outcomes.filter(col("actual") == 0), KEY)
    )
    ranked_df = top_k_per_group(
        max_scores,
        [*MODEL_KEY_COLUMNS, "police_force"],
        [desc("score"), KEY],
        "risk_rank",
        k,
    )
    return ranked_df.select(
        *MODEL_KEY_COLUMNS,
        "police_force",
        "risk_rank",
        KEY,
        "score",
        "collision_severity",
    )


def recall_by_road_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's fatal recall and false negatives by vehicle type and casualty class.

    To limit join fan-out, scores are pre-aggregated and codes are deduplicated, so a collision
    with many child rows or scores contributes only its distinct codes and models.
    """
    road_user_groups = union_all(
        read_table(spark, data_dir, table_name).select(
            KEY, lit(code_col).alias("group_name"), col(code_col).alias("group_code")
        )
        for table_name, code_col in (
            ("vehicle", "vehicle_type"),
            ("casualty", "casualty_class"),
        )
    )
    n_rows = col("rows")
    n_predicted_fatal = col("flagged")
    actual = col("actual")
    return (
        read_valid_scores(spark, data_dir)
        .groupBy(*MODEL_KEY_COLUMNS, KEY)
        .agg(
            count("*").alias("rows"),
            F.sum(predicted_class(col("score"))).alias("flagged"),
        )
        .join(_read_outcomes(spark, data_dir), KEY)
        .join(road_user_groups.dropna().distinct(), KEY)
        .groupBy(*MODEL_KEY_COLUMNS, "group_name", "group_code")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(n_rows * actual).alias("n_fatal"),
            F.sum((n_rows - n_predicted_fatal) * actual).alias("n_missed"),
            safe_divide(
                F.sum(n_predicted_fatal * actual), F.sum(n_rows * actual)
            ).alias("recall_fatal"),
        )
    )


JOBS = (
    evaluate_scored_runs,
    predictions_export,
    final_comparison,
    paired_auc_test,
    prior_corrected_scores,
    classification_report,
    roc_curve,
    average_precision,
    approx_roc_auc,
    threshold_sweep,
    threshold_for_recall,
    calibration_bins,
    risk_deciles,
    bootstrap_metric_intervals,
    metrics_by_year_and_force,
    model_disagreement,
    top_risk_per_force,
    recall_by_road_user,
)
