"""Mean imputation, scaling and one-hot encoding, with the fitted state stored as a table.

Only the means and standard deviations of numeric variables are collected to the driver, so
categorical variables can have any cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    array_position,
    array_sort,
    avg,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, IntegralType

from rare_events.frames import create_local_dataframe, quoted
from rare_events.functions.levels import MISSING_LEVEL, feature_name, format_level
from rare_events.functions.parsing import finite_or_null
from rare_events.operators.columns import VariableRoles
from rare_events.operators.ordering import with_row_number
from rare_events.workspace import checkpoint, materialize

# Unpivoted values use one column per type, so a single expression can format all categories as
# strings. One expression per variable would make the generated code too large to optimise.
_VALUE_COLUMN_TYPES = {
    "value": "DOUBLE",
    "_whole": "BIGINT",
    "_fraction": "DOUBLE",
    "_text": "STRING",
}


def unpivot_variables(
    df: DataFrame, roles: VariableRoles, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format, with a numeric `value` or a categorical `level` per `variable`."""
    escaped_names = (
        name.replace("\\", "\\\\").replace("'", "\\'") for name in roles.variables
    )
    stacked_df = _stack_columns(
        df, roles, id_cols, [f"'{name}'" for name in escaped_names]
    )
    return stacked_df.select(*id_cols, "variable", _level(roles), "value")


def summarise_variables(
    df: DataFrame, roles: VariableRoles, group_col: str, label_col: str
) -> DataFrame:
    """Compute `moment_aggs` and `n_positive` per group, `variable` and `level`.

    Categories are grouped by raw value, and only the distinct values are formatted as strings.
    Values that map to the same level, such as null and NaN, therefore get separate rows.
    """
    # Grouping would merge 0.0 and -0.0, which are distinct levels.
    signed_zero = when(col("_fraction") == 0, col("_fraction").cast("string"))
    return (
        _stack_columns(df, roles, [group_col, label_col], range(len(roles.variables)))
        .groupBy(
            group_col,
            "variable",
            "_whole",
            "_fraction",
            coalesce("_text", signed_zero).alias("_text"),
        )
        .agg(F.sum(label_col).alias("n_positive"), *moment_aggs())
        .withColumn("variable", lit(list(roles.variables))[col("variable")])
        .select("*", _level(roles))
        .drop("_whole", "_fraction", "_text")
    )


def _stack_columns(
    df: DataFrame, roles: VariableRoles, id_cols: Sequence[str], labels: Sequence
) -> DataFrame:
    """Unpivot into typed value columns, taking `variable` from the SQL literals in `labels`."""
    types = {field.name: field.dataType for field in df.schema}

    def build_struct(name: str, label: str | int) -> str:
        if name in roles.numeric:
            target_col = "value"
        elif isinstance(types[name], IntegralType):
            target_col = "_whole"
        else:
            target_col = "_fraction" if isinstance(types[name], DoubleType) else "_text"
        value_exprs = (
            f"CAST({quoted(name) if value_col == target_col else 'NULL'} AS {dtype}) AS {value_col}"
            for value_col, dtype in _VALUE_COLUMN_TYPES.items()
        )
        return f"struct({label} AS variable, {', '.join(value_exprs)})"

    stack_expr = (
        f"inline(array({', '.join(map(build_struct, roles.variables, labels))}))"
    )
    return df.selectExpr(*id_cols, stack_expr).withColumn(
        "value", finite_or_null(col("value"))
    )


def _level(roles: VariableRoles) -> Column:
    level = coalesce(
        col("_whole").cast("string"),
        "_text",
        format_level(col("_fraction"), DoubleType()),
    )
    return when(~col("variable").isin(list(roles.numeric)), level).alias("level")


def moment_aggs() -> list[Column]:
    """Return mergeable aggregates for the mean and standard deviation of unpivoted values.

    `squares` is the sum of squared deviations from `mean`. If all values are equal, `mean` is
    exactly that value.
    """
    is_constant = F.min("value") == F.max("value")
    return [
        count("*").alias("n_rows"),
        count("value").alias("n_values"),
        when(is_constant, F.min("value")).otherwise(avg("value")).alias("mean"),
        (var_pop("value") * count("value")).alias("squares"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def fit_features(train_df: DataFrame, roles: VariableRoles) -> DataFrame:
    """Return `feature`, `variable`, `level`, `n_rows`, `center` and `spread` per encoded feature.

    Every level gets a feature, however rare; numeric variables with no values are dropped.
    `spread` is the population standard deviation after imputing nulls with `center`.
    """
    is_numeric = col("level").isNull()
    stddev = sqrt(col("squares") / col("n_rows"))
    return (
        unpivot_variables(train_df, roles)
        .groupBy("variable", "level")
        .agg(*moment_aggs())
        .select(
            feature_name("variable", "level").alias("feature"),
            "variable",
            "level",
            when(is_numeric, col("n_values")).otherwise(col("n_rows")).alias("n_rows"),
            col("mean").alias("center"),
            when(col("low") == col("high"), 0.0).otherwise(stddev).alias("spread"),
        )
        .filter(col("n_rows") > 0)
    )


def assign_slots(features_df: DataFrame, roles: VariableRoles) -> DataFrame:
    """Add a zero-based feature index, `slot`, ordered by `roles.variables`, then level string."""
    position = array_position(lit(list(roles.variables)), col("variable"))
    ranked_df = with_row_number(
        features_df.withColumn("position", position), [], ["position", "level"], "slot"
    )
    return ranked_df.withColumn("slot", (col("slot") - 1).cast("int")).drop("position")


def standard_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return (value - mean) / stddev, or 0 for a null. A constant variable is only centred."""
    return (coalesce(value, mean) - mean) / when(stddev > 0, stddev).otherwise(1.0)


def standardize(
    df: DataFrame, train_df: DataFrame, numeric_cols: Sequence[str]
) -> DataFrame:
    """Replace numeric columns with z-scores, or with null if they have no values in `train_df`."""
    feature_stats = fit_features(train_df, VariableRoles(tuple(numeric_cols))).collect()
    z_scores = {
        row.variable: standard_score(
            col(quoted(row.variable)), lit(row.center), lit(row.spread)
        )
        for row in feature_stats
    }
    return df.withColumns(
        dict.fromkeys(numeric_cols, lit(None).cast("double")) | z_scores
    )


def build_design_matrix(
    df: DataFrame,
    features_df: DataFrame,
    roles: VariableRoles,
    id_cols: Sequence[str],
    scaled: bool,
) -> DataFrame:
    """Build a sparse design matrix in long format, with one `value` per input row and feature.

    Numeric values are mean-imputed and, if `scaled`, standardized. Unseen levels are dropped.
    The features are materialized first, so that Spark broadcasts them if they are small and
    otherwise splits skewed levels in a shuffle join.
    """
    lookup_df = materialize(features_df).withColumnsRenamed(
        {"variable": "_variable", "level": "_level"}
    )
    join_condition = (col("variable") == col("_variable")) & col("level").eqNullSafe(
        col("_level")
    )
    value, mean = col("value"), col("center")
    numeric_value = (
        standard_score(value, mean, col("spread")) if scaled else coalesce(value, mean)
    )
    return (
        unpivot_variables(df, roles, id_cols)
        .join(lookup_df, join_condition)
        .withColumn("value", when(col("level").isNull(), numeric_value).otherwise(1.0))
        .drop("_variable", "_level")
    )


def find_unseen_levels(
    df: DataFrame, roles: VariableRoles, held_out_col: str, label_col: str
) -> DataFrame:
    """Find levels seen only in held-out rows, with `n_rows`, `n_positive` and `held_out_share`."""
    n_held_out = df.filter(held_out_col).count()
    return (
        unpivot_variables(
            df, VariableRoles(categorical=roles.categorical), [held_out_col, label_col]
        )
        .groupBy("variable", "level")
        .agg(
            count("*").alias("n_rows"),
            F.sum(label_col).alias("n_positive"),
            bool_and(held_out_col).alias("unseen"),
        )
        .filter("unseen")
        .drop("unseen")
        .withColumn("held_out_share", try_divide("n_rows", lit(n_held_out)))
    )


def leave_one_fold_out_stats(
    df: DataFrame, roles: VariableRoles, fold_col: str
) -> DataFrame:
    """Compute statistics per non-null fold and variable from all rows outside that fold.

    Rows are aggregated once by fold. Each fold's `fit_rows`, `center`, `spread` and `n_levels`
    are then derived from the other folds' aggregates, so the input is scanned only once.
    """
    summary_df = checkpoint(
        unpivot_variables(df, roles, [fold_col])
        .groupBy(fold_col, "variable", "level")
        .agg(*moment_aggs())
    )
    # Excluding a fold removes exactly the levels that occur in no other fold.
    exclusive_fold = when(count("*") == 1, F.max(fold_col)).alias(fold_col)
    levels_df = (
        summary_df.filter(col("level").isNotNull())
        .groupBy("variable", "level")
        .agg(exclusive_fold, lit(1).alias("levels"))
    )
    fold_stats_df = (
        summary_df.unionByName(levels_df, allowMissingColumns=True)
        .groupBy("variable", fold_col)
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("n_rows", "n_values", "levels")
            ),
            *(F.max(name).alias(name) for name in ("mean", "squares", "low", "high")),
        )
    )
    stats_struct = struct(
        fold_col, "n_rows", "n_values", "levels", "mean", "squares", "low", "high"
    )
    out_of_fold_df = (
        fold_stats_df.groupBy("variable")
        .agg(array_sort(collect_list(stats_struct)).alias("folds"))
        .select(
            "variable",
            "folds",
            explode(array_compact(f"folds.{fold_col}")).alias(fold_col),
        )
        .withColumn(
            "others",
            F.filter("folds", lambda other: ~other[fold_col].eqNullSafe(col(fold_col))),
        )
    )
    return _merge_moments(out_of_fold_df, "others").select(
        fold_col,
        "variable",
        "fit_rows",
        "center",
        "spread",
        when(col("variable").isin(*roles.categorical), col("levels")).alias("n_levels"),
    )


def _merge_moments(df: DataFrame, moments_col: str) -> DataFrame:
    """Merge an array of `moment_aggs` results into statistics for their combined rows."""

    def sum_by(term) -> Column:
        return aggregate(
            moments_col, lit(0.0), lambda acc, x: acc + zeroifnull(term(x))
        )

    min_value = array_min(f"{moments_col}.low")
    is_constant = min_value == array_max(f"{moments_col}.high")
    mean = try_divide(
        sum_by(lambda x: x.n_values * x.mean), sum_by(lambda x: x.n_values)
    )
    center = col("center")
    sum_squares = sum_by(lambda x: x.squares + x.n_values * (x.mean - center) ** 2)
    stddev = when(is_constant, 0.0).when(
        center.isNotNull(), sqrt(sum_squares / col("fit_rows"))
    )
    return df.withColumns(
        {
            "fit_rows": sum_by(lambda x: x.n_rows).cast("long"),
            "levels": sum_by(lambda x: x.levels).cast("int"),
            "center": when(is_constant, min_value).otherwise(mean),
        }
    ).withColumn("spread", stddev)


def describe_variables(df: DataFrame, roles: VariableRoles) -> DataFrame:
    """Return each variable's position, role, and row, missing value and encoded feature counts."""
    variables_df = create_local_dataframe(
        df.sparkSession,
        [
            (name, position, "numeric" if name in roles.numeric else "categorical")
            for position, name in enumerate(roles.variables, start=1)
        ],
        "variable string, variable_no int, feature_role string",
    )
    is_missing = coalesce(col("level") == MISSING_LEVEL, col("value").isNull())
    counts_df = (
        unpivot_variables(df, roles)
        .groupBy("variable", "level", is_missing.alias("missing"))
        .count()
        .groupBy("variable")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(col("missing"), col("count"))).alias("n_missing"),
            count_if(col("level").isNotNull() | ~col("missing")).alias("n_features"),
        )
    )
    summary_df = variables_df.join(counts_df, "variable", "left").fillna(0)
    return summary_df.withColumn("n_features", col("n_features").cast("int"))
