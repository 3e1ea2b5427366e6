"""Save models with their preprocessing state and load them in another session.

Each model is a single Parquet table written by one job, so its components cannot get out of sync.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from rare_events.frames import collect_bounded, create_local_dataframe, union_all
from rare_events.models.binning import Cells
from rare_events.models.encoding import FEATURE_SCHEMA, Encoding
from rare_events.models.forest import ForestModel
from rare_events.models.lasso import LassoModel
from rare_events.models.training import MAX_SUMMARY_ROWS
from rare_events.models.trees import ForestParams


def save_lasso(spark: SparkSession, model: LassoModel | None, path: str) -> None:
    """Write one row per feature, plus the intercept in slot -1. None is saved as an empty table."""
    rows = []
    if model is not None:
        rows.append((-1, "(intercept)", None, None, None, None, model.intercept))
        rows += [
            (*row, coef)
            for row, coef in zip(model.encoding.lines(), model.coefficients)
        ]
    model_df = create_local_dataframe(
        spark, rows, f"{FEATURE_SCHEMA}, coefficient double"
    )
    model_df.orderBy("slot").write.mode("overwrite").parquet(path)


def load_lasso(spark: SparkSession, path: str) -> LassoModel | None:
    """Load a model written by `save_lasso`."""
    rows = _collect_sorted_by_slot(spark.read.parquet(path))
    if not rows:
        return None
    intercept, *features = rows
    coefficients = np.array([row["coefficient"] for row in features])
    return LassoModel(
        Encoding.from_lines(features), intercept["coefficient"], coefficients
    )


def save_forest(model: ForestModel, path: str) -> None:
    """Write the parameters, features with their bin edges, and nodes, partitioned by `kind`."""
    spark = model.table.sparkSession
    edges = dict(enumerate(model.cells.edges))
    features = [(*row, edges.get(row[0])) for row in model.cells.encoding.lines()]
    params_schema = ", ".join(f"{name} long" for name in ForestParams._fields)
    dfs_by_kind = {
        "parameters": create_local_dataframe(spark, [model.params], params_schema),
        "features": create_local_dataframe(
            spark, features, f"{FEATURE_SCHEMA}, edges array<double>"
        ),
        "nodes": model.nodes.withColumn("forest", lit(0).cast("long")),
    }
    model_df = union_all(
        df.select(lit(kind).alias("kind"), struct(*df.columns).alias(kind))
        for kind, df in dfs_by_kind.items()
    )
    model_df.write.mode("overwrite").partitionBy("kind").parquet(path)


def load_forest(spark: SparkSession, path: str) -> ForestModel:
    """Load a model written by `save_forest`. The nodes are not collected to the driver."""
    model_df = spark.read.parquet(path)
    params_df, features_df, nodes_df = (
        model_df.filter(col("kind") == kind).select(f"{kind}.*")
        for kind in ("parameters", "features", "nodes")
    )
    feature_rows = _collect_sorted_by_slot(features_df)
    edges = [np.array(row["edges"]) for row in feature_rows if row["level"] is None]
    cells = Cells(Encoding.from_lines(feature_rows), edges)
    return ForestModel(nodes_df, 0, cells, ForestParams(**params_df.first().asDict()))


def _collect_sorted_by_slot(features_df: DataFrame) -> list[dict]:
    table = collect_bounded(
        features_df, MAX_SUMMARY_ROWS + 1, "features in a saved model"
    )
    return table.sort_by("slot").to_pylist()
