"""Join the three linked tables into one row per collision and build the train and test sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, month

from rare_events.frames import quoted, ensure_min_parallelism
from rare_events.functions import parsing, temporal
from rare_events.operators import columns, comparison, sampling
from rare_events.operators.columns import VariableRoles
from rare_events.operators.joins import prefilter_by_keys
from rare_events.operators.rollup import attach_rollups, roll_up
from rare_events.plans import collisions
from rare_events.plans.collisions import (
    FIRST_HELD_OUT_YEAR,
    KEY,
    SEED,
    TARGET,
    YEAR,
    is_fatal,
)
from rare_events.sources.sinks import write_csv, write_table
from rare_events.sources.tables import (
    LinkedTables,
    read_csv_table,
    read_linked_tables,
    read_table,
)
from rare_events.workspace import materialize, new_shared_path

# Reserved names for columns that jobs add, which must not overwrite a model variable.
_WORKING_COLUMNS = {
    "actual",
    "split",
    "fold",
    "held_out",
    "repeat",
    "variable",
    "log_odds",
}


def build_child_rollups(casualty: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Compute the eight casualty and vehicle rollups per collision key."""
    for table_name, df in (("casualty", casualty), ("vehicle", vehicle)):
        columns.require_columns(df, collisions.REQUIRED[table_name], table_name)
    return roll_up(
        [KEY],
        (casualty, collisions.CASUALTY_ROLLUPS),
        (vehicle, collisions.VEHICLE_ROLLUPS),
    )


def _parse_time_columns() -> dict[str, Column]:
    return {
        "_date": parsing.parse_date(col("date")),
        "hour_of_day": parsing.hour_of_day(col("time")),
    }


def _derive_time_variables() -> dict[str, Column]:
    """Derive variables from `_parse_time_columns`, in a separate step to avoid reparsing."""
    date = col("_date")
    return {
        "time_band": temporal.time_band(col("hour_of_day")),
        "day_of_week": temporal.day_of_week(date),
        "month": month(date),
        "is_weekend": temporal.is_weekend(date),
    }


def build_model_table(
    records: DataFrame, rollups: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one row per collision record: key, label, typed variables, then the `keep` columns.

    Any column of `records` that is neither dropped nor in `keep` becomes a categorical variable.
    """
    columns.require_columns(records, collisions.REQUIRED["collision"], "collision")
    time_exprs = _derive_time_variables()
    parsed_df = records.withColumns({TARGET: is_fatal()} | _parse_time_columns())
    drop_cols = {*collisions.DROPPED_COLUMNS["collision"], "date", "time"} - set(keep)
    parent_df = columns.drop_columns(parsed_df, drop_cols).drop(
        *collisions.ROLLUP_NAMES
    )
    parent_df = columns.coerce_numeric(parent_df, collisions.RAW_NUMERIC_COLUMNS)
    model_df = attach_rollups(parent_df, rollups, [KEY]).withColumns(time_exprs)

    leading_cols = [KEY, TARGET, *collisions.RAW_NUMERIC_COLUMNS]
    trailing_cols = [*collisions.ROLLUP_NAMES, "hour_of_day", *time_exprs, *keep]
    categorical_cols = [
        name
        for name in parent_df.columns
        if name not in {*leading_cols, *trailing_cols, "_date"}
    ]
    return model_df.selectExpr(
        *map(quoted, leading_cols + categorical_cols + trailing_cols)
    )


def build_linked_model_table(
    tables: LinkedTables, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the model table for all collisions in the linked tables."""
    rollups = build_child_rollups(tables.casualty, tables.vehicle)
    return build_model_table(
        ensure_min_parallelism(tables.collision, KEY), rollups, keep
    )


def infer_variable_roles(
    df: DataFrame, exclude_cols: Sequence[str] = ()
) -> VariableRoles:
    """Classify a model table's variables as numeric or categorical."""
    return columns.feature_roles(
        df, collisions.NUMERIC_COLUMNS, (*collisions.NON_FEATURE_COLUMNS, *exclude_cols)
    )


def read_model_table(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, VariableRoles]:
    """Return the model table for `data_dir`, including the year column, and its variable roles."""
    df = build_linked_model_table(read_linked_tables(spark, data_dir), keep=[YEAR])
    if conflicts := _WORKING_COLUMNS.intersection(name.lower() for name in df.columns):
        raise ValueError(
            f"The jobs need these column names for themselves: {sorted(conflicts)}."
        )
    return df, infer_variable_roles(df)


def materialize_model_table(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, VariableRoles]:
    """Read and materialize the model table for jobs that scan it multiple times."""
    df, roles = read_model_table(spark, data_dir)
    return materialize(df), roles


def build_model_table_from_updates(
    updates: DataFrame, casualty: DataFrame, vehicle: DataFrame
) -> tuple[DataFrame, VariableRoles]:
    """Return the model table for stored updates, including `update_id`, and its variable roles."""
    rollups = prefilter_by_keys(build_child_rollups(casualty, vehicle), updates, KEY)
    df = build_model_table(updates, rollups, collisions.UPDATE_VERSION_COLUMNS)
    return df, infer_variable_roles(df, collisions.UPDATE_VERSION_COLUMNS)


def read_update_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated model table for the update messages in `data_dir`."""
    table_names = ("collision_update", "casualty", "vehicle")
    df, _ = build_model_table_from_updates(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
    return df.distinct()


def summarize_splits(split_df: DataFrame, roles: VariableRoles) -> DataFrame:
    """Count the rows, fatal rows and variables of each role per `split`."""
    return split_df.groupBy("split").agg(
        count("*").alias("n_rows"),
        F.sum(TARGET).alias("n_fatal"),
        lit(len(roles.variables)).alias("n_variables"),
        lit(len(roles.numeric)).alias("n_numeric"),
        lit(len(roles.categorical)).alias("n_categorical"),
    )


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "collision").select(
        KEY, is_fatal().alias(TARGET)
    )


def casualty_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate casualties by collision key, including keys with no matching collision."""
    return roll_up(
        [KEY], (read_table(spark, data_dir, "casualty"), collisions.CASUALTY_ROLLUPS)
    )


def vehicle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vehicles by collision key, including keys with no matching collision."""
    return roll_up(
        [KEY], (read_table(spark, data_dir, "vehicle"), collisions.VEHICLE_ROLLUPS)
    )


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hour, time band, weekday, month and weekend flag, tolerating malformed strings."""
    parsed_exprs = _parse_time_columns()
    derived_exprs = _derive_time_variables()
    df = (
        read_table(spark, data_dir, "collision")
        .withColumns(parsed_exprs)
        .withColumns(derived_exprs)
    )
    return df.select(KEY, *parsed_exprs, *derived_exprs).withColumnRenamed(
        "_date", "collision_date"
    )


def model_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `model_table`: a labelled row per collision, without identifiers or target leakage."""
    output_dir = output_dir or new_shared_path(spark, "model_table")
    df = build_linked_model_table(read_linked_tables(spark, data_dir))
    return write_table(df, f"{output_dir}/model_table")


def scan_linked_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model table from a folder's collision.csv, casualty.csv and vehicle.csv."""
    tables = (read_csv_table(spark, data_dir, name) for name in LinkedTables._fields)
    return build_linked_model_table(LinkedTables(*tables))


def prepare_train_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write an exact stratified split to `train_test`, partitioned by `split`.

    Also writes `dataset_shape`. Returns each collision's stored label and split assignment.
    """
    output_dir = output_dir or new_shared_path(spark, "prepare_train_test")
    df, roles = read_model_table(spark, data_dir)
    # The split needs only the key and label, so the child tables are scanned once, for the write.
    split_df = sampling.stratified_train_test_split(
        df, KEY, TARGET, collisions.TEST_FRACTION, seed
    )
    train_test_df = split_df.selectExpr(
        KEY, TARGET, *map(quoted, roles.variables), "split"
    )
    stored_df = write_table(
        train_test_df, f"{output_dir}/train_test", ["split"]
    ).select(KEY, TARGET, "split")
    write_csv(summarize_splits(stored_df, roles), f"{output_dir}/dataset_shape")
    return stored_df


def dataset_shape(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Count the rows, fatal rows and variables in the train and test splits."""
    roles = infer_variable_roles(
        build_linked_model_table(read_linked_tables(spark, data_dir))
    )
    labels = _read_labels(spark, data_dir)
    split_df = sampling.stratified_train_test_split(
        labels, KEY, TARGET, collisions.TEST_FRACTION, seed
    )
    return summarize_splits(split_df, roles)


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign each collision to one of five shuffled, exactly stratified folds."""
    return sampling.stratified_folds(
        _read_labels(spark, data_dir), KEY, TARGET, collisions.NUM_FOLDS, seed
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each collision so that the fatal and non-fatal classes have equal total weight."""
    return sampling.balanced_weights(_read_labels(spark, data_dir), TARGET)


def stratified_baseline(
    spark: SparkSession,
    data_dir: str,
    seed: int = collisions.BASELINE_SEED,
    first_held_out_year: int = FIRST_HELD_OUT_YEAR,
) -> DataFrame:
    """Generate random baseline predictions for the holdout set from the training class prior."""
    collision = read_table(spark, data_dir, "collision").withColumn(
        "actual", is_fatal()
    )
    held_out = collisions.is_held_out(first_held_out_year)
    prior = lit(collision.filter(~held_out).agg(avg("actual")).first()[0] or 0.0)
    return comparison.stratified_baseline(
        collision.filter(held_out), [KEY], prior, seed
    ).select(
        KEY,
        "actual",
        prior.alias("prior"),
        col("score").cast("int").alias("predicted_class"),
        col("score").alias("predicted_proba_fatal"),
    )


JOBS = (
    casualty_rollup,
    vehicle_rollup,
    time_features,
    model_table,
    scan_linked_csv,
    prepare_train_test,
    dataset_shape,
    stratified_folds,
    balanced_weights,
    stratified_baseline,
)
