"""Streaming model scoring and score monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from rare_events.functions.numeric import is_probability
from rare_events.functions.temporal import utc_week_start
from rare_events.operators.metrics import confusion_matrix_aggs
from rare_events.plans.archive import read_latest_lasso
from rare_events.plans.collisions import KEY, UPDATE_VERSION_COLUMNS, is_fatal
from rare_events.plans.preparation import (
    build_model_table,
    build_child_rollups,
    infer_variable_roles,
)
from rare_events.sources.batch_tables import BatchTable, KeyedTable, build_lookup_table
from rare_events.sources.tables import read_table, stream_table
from rare_events.streaming.runner import Pace, deduplicate_messages, run_stream
from rare_events.workspace import materialize, new_shared_path

_SCORES_SCHEMA = "update_id long, collision_index string, predicted_proba_fatal double, predicted_class int"
_WEEKLY_KEY_COLUMNS = ["run_id", "model", "week_start"]
_WEEKLY_SCHEMA = (
    "run_id long, model string, week_start date, n_messages long, n_invalid long,"
    " n_unmatched long, true_positives long, false_positives long, false_negatives long,"
    " true_negatives long"
)


def stream_lasso_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score incoming records with the latest archived lasso and append to `scores` exactly once.

    Child tables are aggregated at startup, and each micro-batch reads only the buckets it needs.
    """
    output_dir = output_dir or new_shared_path(spark, "stream_lasso_scoring")
    lasso = read_latest_lasso(spark, data_dir)
    casualty_df, vehicle_df = (
        read_table(spark, data_dir, name) for name in ("casualty", "vehicle")
    )
    rollups = build_lookup_table(build_child_rollups(casualty_df, vehicle_df), [KEY])
    scores = BatchTable(spark, f"{output_dir}/scores", _SCORES_SCHEMA)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, spark)
        features_df = build_model_table(
            batch_df, materialize(rollups.look_up(batch_df)), UPDATE_VERSION_COLUMNS
        )
        scores.write(
            lasso.score(
                features_df,
                infer_variable_roles(features_df, UPDATE_VERSION_COLUMNS),
                "update_id",
            ),
            batch_id,
        )

    updates_df = stream_table(spark, data_dir, "collision_update", pace.files_per_batch)
    run_stream(
        deduplicate_messages(updates_df, "update_id"), output_dir, score_batch, pace
    )
    return scores.read().drop("batch")


def weekly_counts(messages_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Compute total, invalid, unmatched and confusion matrix counts per run, model and UTC week."""
    is_valid = is_probability(col("score"))
    return (
        messages_df.join(outcomes_df, KEY, "left")
        .withColumn("actual", when(is_valid, col("outcome")))
        .withColumn("week_start", utc_week_start(col("scored_at")))
        .groupBy(_WEEKLY_KEY_COLUMNS)
        .agg(
            count("*").alias("n_messages"),
            count_if(~is_valid).alias("n_invalid"),
            count_if(is_valid & col("actual").isNull()).alias("n_unmatched"),
            *confusion_matrix_aggs(),
        )
    )


def stream_score_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain `weekly_counts` with each model's confusion matrix, invalid and unmatched counts.

    Each message is counted exactly once, even if late or duplicated. Outcomes are bucketed by key
    at startup, and each micro-batch reads only the buckets for its keys.
    """
    output_dir = output_dir or new_shared_path(spark, "stream_score_monitor")
    collision_df = read_table(spark, data_dir, "collision")
    outcomes = build_lookup_table(
        collision_df.select(KEY, is_fatal().alias("outcome")), [KEY]
    )
    weekly_table = KeyedTable(
        spark, f"{output_dir}/weekly_counts", _WEEKLY_SCHEMA, _WEEKLY_KEY_COLUMNS
    )

    def update_weekly_counts(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, spark)
        counts_df = weekly_counts(batch_df, materialize(outcomes.look_up(batch_df)))
        weekly_table.add(materialize(counts_df), batch_id)

    score_log_df = stream_table(spark, data_dir, "score_log", pace.files_per_batch)
    run_stream(
        deduplicate_messages(score_log_df, "score_id"),
        output_dir,
        update_weekly_counts,
        pace,
    )
    return weekly_table.read()


JOBS = (stream_lasso_scoring, stream_score_monitor)
