"""Retrain the lasso on corrected collisions and promote it only if holdout recall improves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from rare_events.frames import create_local_dataframe, union_all
from rare_events.functions.numeric import logistic, predicted_class
from rare_events.models.lasso import LassoParams
from rare_events.operators.columns import VariableRoles
from rare_events.operators.linear_scoring import LinearModel
from rare_events.operators.metrics import binary_metrics
from rare_events.plans import collisions
from rare_events.plans.archive import read_latest_lasso
from rare_events.plans.collisions import KEY, TARGET, YEAR
from rare_events.plans.corrections import read_corrected_tables
from rare_events.plans.lasso import fit_one_lasso
from rare_events.plans.preparation import build_linked_model_table, infer_variable_roles
from rare_events.plans.reports import PROBABILITY_COLUMN
from rare_events.sources.sinks import write_report, write_table
from rare_events.workspace import materialize, new_shared_path

_CANDIDATES = ("archived", "retrained")
_INTERCEPT_SLOT = -1
_PUBLISHED_SCHEMA = (
    "slot int, feature string, coefficient double, center double, spread double"
)


def retrain_and_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: LassoParams = collisions.STANDARD_LASSO,
    first_held_out_year: int = collisions.FIRST_HELD_OUT_YEAR,
) -> DataFrame:
    """Retrain the lasso on corrected collisions and publish it if fatal recall improves.

    It is compared with the latest archived lasso on the holdout set. Writes both models'
    `held_out_metrics`, and the selected model as `published_model` (empty if there is none).
    """
    output_dir = output_dir or new_shared_path(spark, "retrain_and_publish")
    df, roles = _build_corrected_model_table(spark, data_dir)
    df = materialize(df)
    held_out = collisions.is_held_out(first_held_out_year)
    models = dict.fromkeys(_CANDIDATES)
    if (archived := read_latest_lasso(spark, data_dir)).run_id is not None:
        models["archived"] = archived.model
    if fitted := fit_one_lasso(df.filter(~held_out), roles, params):
        models["retrained"] = LinearModel(
            fitted.intercept, fitted.coefficient_table(spark)
        )

    scored_df = df.filter(held_out).withColumnRenamed(TARGET, "actual")
    for name, model in models.items():
        scored_df = _with_probability(scored_df, roles, model, f"{name}_proba")
    scored_df = materialize(
        scored_df.select(KEY, "actual", *(f"{name}_proba" for name in models))
    )
    score_cols = [col(f"{name}_proba").alias(name) for name in models]
    true_positive_exprs = (
        count_if(predicted_class(score) == 1) for score in score_cols
    )
    archived_tp, retrained_tp = (
        scored_df.filter(col("actual") == 1).agg(*true_positive_exprs).first()
    )
    promoted = retrained_tp > archived_tp

    metrics_df = binary_metrics(
        scored_df.unpivot("actual", score_cols, "model", "score").dropna(), ["model"]
    )
    headers = {
        name: collisions.FATAL_COLUMN_ALIASES.get(name, name)
        for name in metrics_df.columns
    }
    write_report(metrics_df, f"{output_dir}/held_out_metrics", ["model"], headers)
    _publish_model(
        spark, models[_CANDIDATES[promoted]], f"{output_dir}/published_model"
    )
    return scored_df.withColumn("promoted", lit(promoted))


def score_with_published_lasso(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Score every corrected collision using only the `published_model` in `model_dir`."""
    published_df = spark.read.parquet(f"{model_dir}/published_model")
    is_intercept = col("slot") == _INTERCEPT_SLOT
    intercept_row = published_df.filter(is_intercept).first()
    model = intercept_row and LinearModel(
        intercept_row.coefficient, published_df.filter(~is_intercept)
    )
    scored_df = _with_probability(
        *_build_corrected_model_table(spark, data_dir), model, PROBABILITY_COLUMN
    )
    return scored_df.select(KEY, PROBABILITY_COLUMN)


def _build_corrected_model_table(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, VariableRoles]:
    df = build_linked_model_table(read_corrected_tables(spark, data_dir), keep=[YEAR])
    return df, infer_variable_roles(df)


def _with_probability(
    df: DataFrame, roles: VariableRoles, model: LinearModel | None, output_col: str
) -> DataFrame:
    if model is None:
        return df.withColumn(output_col, lit(None).cast("double"))
    scored_df = model.with_log_odds(df, roles, KEY)
    return scored_df.withColumn(output_col, logistic(col("log_odds"))).drop("log_odds")


def _publish_model(spark: SparkSession, model: LinearModel | None, path: str) -> None:
    """Write the intercept and features as one table so they always share a model version."""
    intercept_rows = (
        [(_INTERCEPT_SLOT, "(intercept)", model.intercept, None, None)] if model else []
    )
    dfs = [
        create_local_dataframe(spark, intercept_rows, _PUBLISHED_SCHEMA),
        *([model.features] if model else []),
    ]
    write_table(union_all(dfs).orderBy("slot"), path)


JOBS = (retrain_and_publish, score_with_published_lasso)
