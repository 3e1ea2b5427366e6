"""Screen variables before modelling for target leakage, pairwise association and drift."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    isnan,
    least,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from rare_events.frames import create_local_dataframe, quoted
from rare_events.functions.levels import MISSING_LEVEL, format_level
from rare_events.operators.columns import VariableRoles
from rare_events.operators.metrics import roc_auc_agg
from rare_events.operators.ordering import with_running_totals
from rare_events.operators.preprocess import unpivot_variables, standardize
from rare_events.workspace import materialize

_PAIR_COLUMNS = ["variable_a", "variable_b"]


def _raw_level(field: StructField) -> Column:
    value = col(quoted(field.name))
    if isinstance(field.dataType, (DoubleType, FloatType)):
        value = when(~isnan(value), value + 0.0)
    return value.cast("string")


def single_column_auc(
    df: DataFrame, columns: Sequence[str], label: Column, held_out: Column
) -> DataFrame:
    """Return each column's training `n_levels` and its `held_out_auc` as the only predictor.

    A held-out row's score is the positive rate of training rows with the same raw value, or the
    overall training rate for unseen values. Counts are aggregated per value in a single pass, so
    rows are never scored individually.
    """
    levels = array(*(_raw_level(df.schema[name]) for name in columns))
    is_held_out = col("held_out")
    is_positive = col("actual") == 1
    level_counts_df = materialize(
        df.select(label.alias("actual"), held_out.alias("held_out"), posexplode(levels))
        .groupBy("pos", "col")
        .agg(
            count_if(~is_held_out).alias("fit_rows"),
            count_if(~is_held_out & is_positive).alias("fit_positives"),
            count_if(is_held_out & is_positive).alias("positives"),
            count_if(is_held_out & ~is_positive).alias("negatives"),
        )
        .drop("col")
    )
    prior = level_counts_df.agg(
        try_divide(F.sum("fit_positives"), F.sum("fit_rows"))
    ).first()[0]
    score = coalesce(try_divide("fit_positives", "fit_rows"), lit(prior)).alias("score")
    score_counts_df = level_counts_df.groupBy("pos", score).agg(
        *(F.sum(name).alias(name) for name in ("positives", "negatives")),
        count_if(col("fit_rows") > 0).alias("n_levels"),
    )
    auc_df = (
        with_running_totals(score_counts_df, ["pos"], [desc("score")], ["positives"])
        .groupBy("pos")
        .agg(F.sum("n_levels").alias("n_levels"), roc_auc_agg().alias("auc"))
    )
    columns_df = create_local_dataframe(
        df.sparkSession, enumerate(columns), "pos int, column_name string"
    )
    return columns_df.join(auc_df, "pos", "left").select(
        "column_name",
        zeroifnull("n_levels").alias("n_levels"),
        when(col("n_levels") > 0, col("auc")).alias("held_out_auc"),
    )


def compute_associations(df: DataFrame, roles: VariableRoles) -> DataFrame:
    """Compute `association`: Pearson correlation for numeric pairs, Cramer's V for categorical.

    Missing numeric values are mean-imputed. The association is null if either variable is constant.
    """
    variables_by_role = {
        "numeric": sorted(roles.numeric),
        "categorical": sorted(roles.categorical),
    }
    pairs = [
        (*pair, role)
        for role, names in variables_by_role.items()
        for pair in combinations(names, 2)
    ]
    schema = "variable_a string, variable_b string, feature_role string"
    associations_df = _pearson_correlations(df, variables_by_role["numeric"]).union(
        _cramers_v(df, variables_by_role["categorical"])
    )
    return create_local_dataframe(df.sparkSession, pairs, schema).join(
        associations_df, _PAIR_COLUMNS, "left"
    )


def _explode_value_pairs(df: DataFrame, values: Sequence[Column]) -> DataFrame:
    """Explode each row into value pairs `a` and `b`, with their positions `i` < `j`."""
    remaining_values = F.slice("values", col("i") + 2, len(values))
    return (
        df.select(array(*values).alias("values"))
        .select("values", posexplode("values").alias("i", "a"))
        .select("i", "a", posexplode(remaining_values).alias("j", "b"))
        .withColumn("j", col("i") + col("j") + 1)
    )


def _with_variable_names(associations_df: DataFrame, names: list[str]) -> DataFrame:
    variables = (
        lit(names)[col(index_col)].alias(name)
        for index_col, name in zip("ij", _PAIR_COLUMNS)
    )
    return associations_df.select(*variables, "association")


def _pearson_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    z_score_pairs_df = _explode_value_pairs(
        standardize(df, df, columns), list(map(quoted, columns))
    )
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = when(has_variance, avg(col("a") * col("b"))).alias("association")
    return _with_variable_names(
        z_score_pairs_df.groupBy("i", "j").agg(correlation), columns
    )


def _cramers_v(df: DataFrame, columns: list[str]) -> DataFrame:
    levels = [
        format_level(col(quoted(name)), df.schema[name].dataType) for name in columns
    ]
    total = df.count()
    observed = col("count")
    marginal_product = col("product")
    marginal_a, marginal_b = (
        F.sum(observed)
        .over(Window.partitionBy("i", "j", level_col))
        .cast("decimal(18)")
        for level_col in "ab"
    )
    expected = marginal_product.cast("double") / total
    # Each empty contingency cell adds its expected count. Exact sums give their total by subtraction.
    empty_cell_term = (
        lit(total).cast("decimal(18)") * total - F.sum(marginal_product)
    ).cast("double") / total
    chi_square = F.sum((observed - expected) ** 2 / expected) + empty_cell_term
    min_dof = least(count_distinct("a"), count_distinct("b")) - 1
    associations_df = (
        _explode_value_pairs(df, levels)
        .groupBy("i", "j", "a", "b")
        .count()
        .withColumn("product", marginal_a * marginal_b)
        .groupBy("i", "j")
        .agg(sqrt(try_divide(chi_square, total * min_dof)).alias("association"))
    )
    return _with_variable_names(associations_df, columns)


def compute_drift(df: DataFrame, roles: VariableRoles, held_out_col: str) -> DataFrame:
    """Compare training and held-out data per variable: row counts, missing rates and `distance`.

    Uses the total variation distance for categorical variables and the exact Kolmogorov-Smirnov
    distance for numeric ones. The distance is null if either split has no values.
    """
    split_filters = {"fit": ~col(held_out_col), "held_out": col(held_out_col)}
    is_missing_numeric = col("level").isNull() & col("value").isNull()
    is_missing = is_missing_numeric | (col("level") == MISSING_LEVEL)
    counts_df = (
        unpivot_variables(df, roles, [held_out_col])
        .groupBy("variable", "level", "value")
        .agg(
            *(
                count_if(condition).alias(f"{split}_rows")
                for split, condition in split_filters.items()
            )
        )
        .withColumns(
            {
                split: when(is_missing_numeric, 0).otherwise(col(f"{split}_rows"))
                for split in split_filters
            }
        )
    )

    def abs_proportion_diff(prefix: str) -> Column:
        fit_proportion, held_out_proportion = (
            try_divide(prefix + split, f"total_{split}") for split in split_filters
        )
        return F.abs(fit_proportion - held_out_proportion)

    def missing_rate(split: str) -> Column:
        row_count = col(f"{split}_rows")
        return try_divide(
            F.sum(when(is_missing, row_count).otherwise(0)), F.sum(row_count)
        )

    is_numeric = col("variable").isin(list(roles.numeric))
    drift_df = (
        with_running_totals(
            counts_df, ["variable"], ["level", "value"], list(split_filters)
        )
        .groupBy("variable")
        .agg(
            *(F.sum(f"{split}_rows").alias(f"{split}_rows") for split in split_filters),
            *(
                missing_rate(split).alias(f"{split}_missing_share")
                for split in split_filters
            ),
            when(is_numeric, F.max(abs_proportion_diff("running_")))
            .otherwise(F.sum(abs_proportion_diff("")) / 2)
            .alias("distance"),
        )
    )
    variables_df = create_local_dataframe(
        df.sparkSession, zip(roles.variables), "variable string"
    ).withColumn("feature_role", when(is_numeric, "numeric").otherwise("categorical"))
    return variables_df.join(drift_df, "variable", "left").fillna(
        0, [f"{split}_rows" for split in split_filters]
    )
