"""Feature engineering jobs: variable roles, fitted scaling and vocabularies, and design matrices.

Jobs that use a holdout set fit only on collisions before `first_held_out_year`.
"""

from pyspark.sql import DataFrame, SparkSession

from rare_events.operators import preprocess, screening
from rare_events.plans.collisions import (
    FATAL_COLUMN_ALIASES,
    FIRST_HELD_OUT_YEAR,
    KEY,
    TARGET,
    YEAR,
    is_held_out,
)
from rare_events.plans.preparation import read_model_table, materialize_model_table
from rare_events.workspace import materialize


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the model's variables with their roles, missing counts and encoded widths."""
    return preprocess.describe_variables(*read_model_table(spark, data_dir))


def standardize_numeric(
    spark: SparkSession, data_dir: str, first_held_out_year: int = FIRST_HELD_OUT_YEAR
) -> DataFrame:
    """Impute and standardize numeric variables using training means and standard deviations."""
    df, roles = read_model_table(spark, data_dir)
    held_out = is_held_out(first_held_out_year).alias("held_out")
    numeric_df = materialize(df.select(KEY, held_out, *roles.numeric))
    return preprocess.standardize(
        numeric_df, numeric_df.filter("NOT held_out"), roles.numeric
    )


def encoded_feature_names(
    spark: SparkSession, data_dir: str, first_held_out_year: int = FIRST_HELD_OUT_YEAR
) -> DataFrame:
    """List each encoded feature with its slot, name, variable, level and training row count."""
    df, roles = read_model_table(spark, data_dir)
    features = preprocess.fit_features(
        df.filter(~is_held_out(first_held_out_year)), roles
    )
    indexed_features = preprocess.assign_slots(features.drop("center", "spread"), roles)
    return indexed_features.select("slot", "feature", "variable", "level", "n_rows")


def linear_design_matrix(
    spark: SparkSession, data_dir: str, first_held_out_year: int = FIRST_HELD_OUT_YEAR
) -> DataFrame:
    """Build the linear model's sparse design matrix, with standardized numeric features."""
    df, roles = materialize_model_table(spark, data_dir)
    features = preprocess.fit_features(
        df.filter(~is_held_out(first_held_out_year)), roles
    )
    indexed_features = preprocess.assign_slots(features, roles)
    matrix = preprocess.build_design_matrix(
        df, indexed_features, roles, [KEY], scaled=True
    )
    return matrix.select(KEY, "slot", "value")


def tree_design_matrix(
    spark: SparkSession, data_dir: str, first_held_out_year: int = FIRST_HELD_OUT_YEAR
) -> DataFrame:
    """Build the random forest's sparse design matrix, with imputed, unscaled numeric features."""
    df, roles = materialize_model_table(spark, data_dir)
    features = preprocess.fit_features(
        df.filter(~is_held_out(first_held_out_year)), roles
    )
    matrix = preprocess.build_design_matrix(df, features, roles, [KEY], scaled=False)
    return matrix.select(KEY, "feature", "value")


def fold_preprocessing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the means, standard deviations and vocabulary sizes per leave-one-year-out fold."""
    df, roles = read_model_table(spark, data_dir)
    fold_stats = preprocess.leave_one_fold_out_stats(df, roles, YEAR)
    return fold_stats.withColumnRenamed(YEAR, "held_out_year")


def unseen_level_report(
    spark: SparkSession, data_dir: str, first_held_out_year: int = FIRST_HELD_OUT_YEAR
) -> DataFrame:
    """Report holdout levels unseen in training (encoded as all zeros), with collision counts."""
    df, roles = read_model_table(spark, data_dir)
    flagged_df = df.withColumn("held_out", is_held_out(first_held_out_year))
    unseen_levels = preprocess.find_unseen_levels(flagged_df, roles, "held_out", TARGET)
    return unseen_levels.withColumnsRenamed(FATAL_COLUMN_ALIASES)


def variable_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure associations between variables; redundant ones can share or swap importance."""
    return screening.compute_associations(*materialize_model_table(spark, data_dir))


def variable_drift(
    spark: SparkSession, data_dir: str, first_held_out_year: int = FIRST_HELD_OUT_YEAR
) -> DataFrame:
    """Measure each variable's distribution drift between the training and holdout years."""
    df, roles = read_model_table(spark, data_dir)
    flagged_df = df.withColumn("held_out", is_held_out(first_held_out_year))
    return screening.compute_drift(flagged_df, roles, "held_out")


JOBS = (
    feature_roles,
    standardize_numeric,
    encoded_feature_names,
    linear_design_matrix,
    tree_design_matrix,
    fold_preprocessing_state,
    unseen_level_report,
    variable_redundancy,
    variable_drift,
)
