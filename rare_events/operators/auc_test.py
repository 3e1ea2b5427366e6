"""Paired test for the difference between two models' ROC AUCs (DeLong et al., 1988)."""

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    pandas_udf,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from rare_events.operators.metrics import counts_by_threshold
from rare_events.workspace import materialize

_MIN_STANDARD_ERROR = 1e-12


def paired_auc_test(
    df: DataFrame, group_cols: Sequence[str], first_col: str, second_col: str
) -> DataFrame:
    """Return both AUCs, their difference and DeLong's test per group, using `actual` as the label.

    A row's placement value is the fraction of the opposite class it is ranked correctly against.
    It is computed per distinct score from running totals, which avoids a pairwise join.
    """
    is_positive = col("actual") == 1
    placements_df = df = materialize(
        df.select(*group_cols, "actual", first_col, second_col)
    )
    for name in (first_col, second_col):
        # Use doubled integer counts so that equal placements have exactly zero variance.
        lookup_df = counts_by_threshold(
            df.withColumnRenamed(name, "score"), group_cols
        ).select(
            *group_cols,
            col("score").alias(name),
            expr("2 * (total_negatives - running_negatives) + negatives").alias(
                "if_positive"
            ),
            expr("2 * running_positives - positives").alias("if_negative"),
        )
        # Materialize the lookup table so Spark can split partitions skewed by a frequent score.
        placements_df = (
            placements_df.join(materialize(lookup_df), [*group_cols, name])
            .withColumn(
                name,
                when(is_positive, col("if_positive")).otherwise(col("if_negative")),
            )
            .select(df.columns)
        )

    def auc(name: str) -> Column:
        return try_divide(avg(when(is_positive, col(name))), 2 * count_if(~is_positive))

    def variance(in_class: Column) -> Column:
        sample_variance = var_samp(when(in_class, col(first_col) - col(second_col)))
        return try_divide(
            sample_variance, (2 * count_if(~in_class)) ** 2 * count_if(in_class)
        )

    std_error = col("standard_error")
    return (
        placements_df.groupBy(*group_cols)
        .agg(
            count("*").alias("n_pairs"),
            count_if(is_positive).alias("n_positive"),
            *(auc(name).alias(f"{name}_auc") for name in (first_col, second_col)),
            (auc(first_col) - auc(second_col)).alias("auc_difference"),
            sqrt(variance(is_positive) + variance(~is_positive)).alias(
                "standard_error"
            ),
        )
        .withColumn(
            "z_score",
            when(std_error >= _MIN_STANDARD_ERROR, col("auc_difference") / std_error),
        )
        .withColumn("p_value", pandas_udf(_two_sided_p_values, "double")("z_score"))
    )


def _two_sided_p_values(z_scores: pd.Series) -> pd.Series:
    return (z_scores.abs() / math.sqrt(2)).map(math.erfc)
