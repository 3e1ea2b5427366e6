"""Exact classification metrics for any number of models at once.

The operators read `actual` (0 or 1) and `score` from `scored_df` and group their results by
`group_cols`. Rows are pre-aggregated per distinct score, so ties do not cause partition skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    concat,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from rare_events.functions.numeric import DECISION_THRESHOLD, safe_divide
from rare_events.operators.ordering import with_running_totals


def class_count_aggs() -> list[Column]:
    """Return aggregate expressions that count `positives` and `negatives`."""
    actual = col("actual")
    return [
        count_if(actual == 1).alias("positives"),
        count_if(actual == 0).alias("negatives"),
    ]


def confusion_matrix_aggs() -> list[Column]:
    """Return aggregates for the four confusion matrix cells, ignoring rows with a null `actual`."""
    is_positive = col("actual") == 1
    predicted_positive = col("score") > DECISION_THRESHOLD
    return [
        count_if(is_positive & predicted_positive).alias("true_positives"),
        count_if(~is_positive & predicted_positive).alias("false_positives"),
        count_if(is_positive & ~predicted_positive).alias("false_negatives"),
        count_if(~is_positive & ~predicted_positive).alias("true_negatives"),
    ]


def counts_by_threshold(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return class counts per distinct score, running counts at or above it, and group totals."""
    counts_df = scored_df.groupBy(*group_cols, "score").agg(*class_count_aggs())
    return with_running_totals(
        counts_df, group_cols, [desc("score")], ["positives", "negatives"]
    )


def roc_auc_agg() -> Column:
    """Aggregate `counts_by_threshold` to ROC AUC. Ties count as half; null if a class is absent."""
    positives_above = col("running_positives") - col("positives") / 2
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return try_divide(F.sum(positives_above * col("negatives")), n_pairs)


def binary_metrics(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `n_rows`, `n_positive`, `accuracy`, `recall` and `roc_auc` per group."""
    predicted_positive = col("score") > DECISION_THRESHOLD
    positives = col("positives")
    negatives = col("negatives")
    n_rows = F.sum(positives + negatives)
    return (
        counts_by_threshold(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            n_rows.alias("n_rows"),
            F.sum(positives).alias("n_positive"),
            safe_divide(
                F.sum(when(predicted_positive, positives).otherwise(negatives)), n_rows
            ).alias("accuracy"),
            safe_divide(
                F.sum(when(predicted_positive, positives)), F.sum(positives)
            ).alias("recall"),
            roc_auc_agg().alias("roc_auc"),
        )
    )


def classification_report(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and support per `report_line`.

    The report has a row for each class present in the labels or predictions, plus 'macro avg',
    'weighted avg' and 'accuracy' rows. Accuracy is reported in the `f1_score` column.
    """
    metric_names = ("precision", "recall", "f1_score")

    def build_row(name: str, values: Sequence[Column], support: Column) -> Column:
        metrics = (value.alias(metric) for value, metric in zip(values, metric_names))
        return struct(
            lit(name).alias("report_line"), *metrics, support.alias("support")
        )

    def build_class_row(name: str, tp_col: str, fp_col: str, fn_col: str) -> Column:
        n_predicted = col(tp_col) + col(fp_col)
        support = col(tp_col) + col(fn_col)
        f1_score = safe_divide(2 * col(tp_col), n_predicted + support)
        values = (
            safe_divide(tp_col, n_predicted),
            safe_divide(tp_col, support),
            f1_score,
        )
        return when(n_predicted + support > 0, build_row(name, values, support))

    def average_metrics(weight) -> list[Column]:
        def sum_by(term) -> Column:
            return aggregate("classes", lit(0.0), lambda acc, row: acc + term(row))

        return [
            sum_by(lambda row: row[name] * weight(row)) / sum_by(weight)
            for name in metric_names
        ]

    class_rows = array(
        build_class_row("0", "true_negatives", "false_negatives", "false_positives"),
        build_class_row("1", "true_positives", "false_positives", "false_negatives"),
    )
    n_rows = col("n_rows")
    null_metric = lit(None).cast("double")
    accuracy = (col("true_positives") + col("true_negatives")) / n_rows
    summary_rows = array(
        build_row("accuracy", (null_metric, null_metric, accuracy), n_rows),
        build_row("macro avg", average_metrics(lambda row: lit(1)), n_rows),
        build_row("weighted avg", average_metrics(lambda row: row["support"]), n_rows),
    )
    return (
        scored_df.groupBy(*group_cols)
        .agg(count("*").alias("n_rows"), *confusion_matrix_aggs())
        .filter(n_rows > 0)
        .withColumn("classes", array_compact(class_rows))
        .select(*group_cols, inline(concat("classes", summary_rows)))
    )
