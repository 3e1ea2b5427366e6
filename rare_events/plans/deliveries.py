"""Validate and ingest delivered CSV folders from the raw lines in the `csv_line` table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, concat, concat_ws, lit, sha1, when
from pyspark.sql.types import StructType

from rare_events.frames import ensure_min_parallelism
from rare_events.operators import csv_lines
from rare_events.operators.rollup import attach_rollups, roll_up
from rare_events.plans import collisions
from rare_events.plans.collisions import KEY, TARGET, is_fatal
from rare_events.session import run_concurrently
from rare_events.sources.csv_files import read_typed_csv
from rare_events.sources.schemas import get_csv_types
from rare_events.sources.sinks import replace_partitions, write_csv
from rare_events.sources.tables import LinkedTables, read_table
from rare_events.workspace import materialize, new_shared_path

FILE_NAMES = {table: f"{table}.csv" for table in LinkedTables._fields}

# Columns that the analysis references by name, in load report order.
_ANALYSIS_COLUMNS = (
    KEY,
    "collision_severity",
    "date",
    "time",
    "number_of_vehicles",
    "number_of_casualties",
    "longitude",
    "latitude",
    *(
        measure.column
        for measure in collisions.CASUALTY_ROLLUPS + collisions.VEHICLE_ROLLUPS
    ),
)
_VEHICLE_SUMMARY_COLUMNS = (
    KEY,
    "vehicle_reference",
    "age_of_vehicle",
    "generic_make_model",
    "driver_imd_decile",
    "lsoa_of_driver",
    "escooter_flag",
)
_QUARANTINE_SCHEMA = (
    "folder string, file_name string, line_no long, line_text string, problem string"
)


def _get_all_column_types() -> dict[str, str]:
    return {
        name: dtype
        for table in FILE_NAMES
        for name, dtype in get_csv_types(table).items()
    }


def filter_expected_files(lines_df: DataFrame) -> DataFrame:
    """The lines of files named exactly collision.csv, casualty.csv or vehicle.csv."""
    return lines_df.filter(col("file_name").isin(*FILE_NAMES.values()))


def _filter_valid_records(records_df: DataFrame, table: str) -> DataFrame:
    return records_df.filter(
        (col("file_name") == FILE_NAMES[table]) & col("problem").isNull()
    )


def build_table_schemas() -> dict[str, StructType]:
    """Build one schema per source table, plus a `quarantine` schema for malformed lines."""
    schemas = {"quarantine": _QUARANTINE_SCHEMA}
    for table in FILE_NAMES:
        columns_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in get_csv_types(table).items()
        )
        schemas[table] = f"folder string, line_no long, {columns_ddl}"
    return {table: StructType.fromDDL(schema) for table, schema in schemas.items()}


def load_lines(
    lines_df: DataFrame,
    headers_df: DataFrame,
    write_fn: Callable[[str, DataFrame], object],
) -> DataFrame:
    """Parse data lines once, write each table's rows with `write_fn`, and return the records."""
    is_rejected = col("problem").isNotNull()
    records_df = csv_lines.read_records(lines_df, headers_df, _get_all_column_types())
    records_df = materialize(
        records_df.withColumn("line_text", when(is_rejected, col("line_text")))
    )
    records_by_table = {
        table: _filter_valid_records(records_df, table) for table in FILE_NAMES
    }
    records_by_table["quarantine"] = records_df.filter(is_rejected)
    write_tasks = (
        partial(write_fn, table, records_by_table[table].select(schema.names))
        for table, schema in build_table_schemas().items()
    )
    run_concurrently(records_df.sparkSession, *write_tasks)
    return records_df


def load_folders(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Load whole folders, overwriting their existing rows, and return their parsed records.

    Every table has one `delivery` partition per folder, so other folders are unaffected and a
    partially failed load can be recovered by rerunning it.
    """
    # The prefixed hash is path-safe and stays a string under Spark's partition type inference.
    delivery = concat(lit("d"), sha1("folder")).alias("delivery")
    partitions_df = materialize(lines_df.select("folder").distinct().select(delivery))

    def write_partitions(table: str, df: DataFrame) -> None:
        replace_partitions(
            df.select("*", delivery), f"{output_dir}/{table}", partitions_df
        )

    expected_lines_df = filter_expected_files(lines_df)
    return load_lines(
        ensure_min_parallelism(csv_lines.data_lines(expected_lines_df)),
        csv_lines.get_valid_headers(expected_lines_df),
        write_partitions,
    )


def csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered files into typed tables by header name, quarantining malformed lines.

    Writes the Parquet tables `collision`, `casualty`, `vehicle` and `quarantine`, and returns every
    data line's `status` with the values that the analysis uses.
    """
    output_dir = output_dir or new_shared_path(spark, "csv_ingest")
    records_df = load_folders(read_table(spark, data_dir, "csv_line"), output_dir)
    status = when(col("problem").isNull(), "loaded").otherwise("rejected")
    return records_df.select(
        *csv_lines.FILE_KEYS, "line_no", status.alias("status"), *_ANALYSIS_COLUMNS
    )


def csv_folder_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each folder has all three files with every required (used or dropped) column."""
    required_columns = {
        FILE_NAMES[table]: columns for table, columns in collisions.REQUIRED.items()
    }
    return csv_lines.validate_folders(
        read_table(spark, data_dir, "csv_line"), required_columns
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer every delivered file's column types to show schema differences between senders."""
    lines_df = read_table(spark, data_dir, "csv_line")
    data_lines_df = ensure_min_parallelism(csv_lines.data_lines(lines_df))
    return csv_lines.infer_types(
        data_lines_df, csv_lines.get_valid_headers(lines_df), always_text=[KEY]
    )


def csv_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the levels of every non-identifier column, treating 3 and 3.0 as the same level."""
    lines_df = filter_expected_files(read_table(spark, data_dir, "csv_line"))
    data_lines_df = ensure_min_parallelism(csv_lines.data_lines(lines_df))
    id_cols = [KEY, "collision_ref_no"]
    return csv_lines.count_category_levels(
        data_lines_df, csv_lines.get_valid_headers(lines_df), skip=id_cols
    )


def read_vehicle_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a vehicle CSV file or directory, allowing multiline notes."""
    return read_typed_csv(spark, data_dir, get_csv_types("vehicle")).select(
        *_VEHICLE_SUMMARY_COLUMNS
    )


def csv_linked_rollups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build labelled collisions with their roll-ups directly from each folder's three files.

    Folders with a missing file are skipped and listed in `skipped_folders`.
    """
    output_dir = output_dir or new_shared_path(spark, "csv_linked_rollups")
    lines_df = read_table(spark, data_dir, "csv_line")
    missing_files = (
        when(~bool_or(col("file_name") == name), name) for name in FILE_NAMES.values()
    )
    folders_df = materialize(
        lines_df.groupBy("folder").agg(
            concat_ws(" ", *missing_files).alias("missing_files")
        )
    )
    skipped_df = folders_df.filter(col("missing_files") != "")
    write_csv(skipped_df, f"{output_dir}/skipped_folders")

    all_types = _get_all_column_types()
    analysis_types = {name: all_types[name] for name in _ANALYSIS_COLUMNS}
    expected_lines_df = filter_expected_files(lines_df)
    data_lines_df = ensure_min_parallelism(
        csv_lines.data_lines(expected_lines_df)
    ).join(skipped_df, "folder", "left_anti")
    records_df = materialize(
        csv_lines.read_records(
            data_lines_df,
            csv_lines.get_valid_headers(expected_lines_df),
            analysis_types,
        ).drop("line_text")
    )
    join_keys = ["folder", KEY]
    rollups_df = roll_up(
        join_keys,
        (_filter_valid_records(records_df, "casualty"), collisions.CASUALTY_ROLLUPS),
        (_filter_valid_records(records_df, "vehicle"), collisions.VEHICLE_ROLLUPS),
    )
    # Collision keys may repeat; materializing the roll-ups lets Spark split skewed join partitions.
    return attach_rollups(
        _filter_valid_records(records_df, "collision"),
        materialize(rollups_df),
        join_keys,
    ).select(
        "folder", "line_no", KEY, is_fatal().alias(TARGET), *collisions.ROLLUP_NAMES
    )


JOBS = (
    csv_ingest,
    csv_folder_validation,
    csv_type_inference,
    csv_category_levels,
    read_vehicle_csv,
    csv_linked_rollups,
)
