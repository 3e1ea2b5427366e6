"""Select the best candidates of multiple hyperparameter searches from their fold scores.

`group_cols` identifies a search, and `index_col` holds a candidate's position in its grid.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    count,
    desc,
    forall,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from rare_events.operators.joins import salted_join
from rare_events.operators.ordering import with_running_totals, top_k_per_group

# Means this close differ only by floating-point error and count as tied.
TIE_TOLERANCE = 1e-12


def summarise_folds(candidates_df: DataFrame, scores_col: str) -> DataFrame:
    """Add the `mean`, `worst` and `best` of an array of fold scores; null if any fold failed."""
    is_complete = (size(scores_col) > 0) & forall(
        scores_col, lambda score: score.isNotNull()
    )
    sorted_scores = when(is_complete, sort_array(scores_col))
    total = aggregate(sorted_scores, lit(0.0), lambda acc, score: acc + score)
    return candidates_df.withColumns(
        {
            "mean": try_divide(total, size(scores_col)),
            "worst": array_min(sorted_scores),
            "best": array_max(sorted_scores),
        }
    )


def select_best_candidates(
    summary_df: DataFrame, group_cols: Sequence[str], index_col: str
) -> DataFrame:
    """Return the candidate with the highest `mean` per search, breaking ties by lowest index."""
    max_means_df = summary_df.groupBy(*group_cols).agg(F.max("mean").alias("_highest"))
    top_candidates_df = salted_join(
        summary_df, max_means_df, group_cols, index_col
    ).filter(col("mean") + TIE_TOLERANCE >= col("_highest"))
    return top_k_per_group(
        top_candidates_df, group_cols, [index_col], "_place", 1
    ).drop("_highest", "_place")


def rank_candidates(
    summary_df: DataFrame, group_cols: Sequence[str], index_col: str
) -> DataFrame:
    """Add each candidate's `rank` within its search and flag the best one as `chosen`.

    The rank is 1 plus the number of means above the candidate's threshold, its own mean plus
    `TIE_TOLERANCE`. Means and thresholds are sorted together, so a running count of the means
    gives the rank without pairwise comparisons.
    """
    mean = col("mean")
    mean_counts_df = summary_df.groupBy(*group_cols, mean.alias("_at")).agg(
        count("mean").alias("rivals")
    )
    thresholds_df = summary_df.withColumns(
        {"_at": mean + TIE_TOLERANCE, "rivals": lit(0)}
    )
    combined_df = thresholds_df.unionByName(mean_counts_df, allowMissingColumns=True)
    ranked_df = (
        with_running_totals(
            combined_df, group_cols, [desc("_at"), "rivals", index_col], ["rivals"]
        )
        .filter(col(index_col).isNotNull())
        .withColumn(
            "rank", when(mean.isNotNull(), col("running_rivals") + 1).cast("int")
        )
        .select(*summary_df.columns, "rank")
    )
    best_df = select_best_candidates(summary_df, group_cols, index_col).select(
        *group_cols, index_col, lit(True).alias("chosen")
    )
    return ranked_df.join(best_df, [*group_cols, index_col], "left").fillna(
        {"chosen": False}
    )
