"""Readers for input tables stored as `<name>.parquet` or `<name>.csv` files or directories."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rare_events.sources import files
from rare_events.sources.csv_files import read_typed_csv
from rare_events.sources.schemas import get_csv_types, schema_of


class LinkedTables(NamedTuple):
    """The collision table and its two child tables."""

    collision: DataFrame
    casualty: DataFrame
    vehicle: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from Parquet, falling back to CSV with headers for the three linked tables."""
    if files.exists(spark, parquet_path := f"{data_dir}/{name}.parquet"):
        return spark.read.parquet(parquet_path)
    return read_csv_table(spark, data_dir, name)


def read_csv_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the three linked tables from `<name>.csv`."""
    if name in LinkedTables._fields and files.exists(
        spark, csv_path := f"{data_dir}/{name}.csv"
    ):
        return read_typed_csv(spark, csv_path, get_csv_types(name))
    raise FileNotFoundError(f"The folder '{data_dir}' has no {name} table.")


def read_linked_tables(spark: SparkSession, data_dir: str) -> LinkedTables:
    """Read collision, casualty and vehicle; raise an error naming `data_dir` if one is missing."""
    return LinkedTables(
        *(read_table(spark, data_dir, name) for name in LinkedTables._fields)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a Parquet table with its declared schema, limiting the files per micro-batch."""
    # A glob lets the path match either a single file or a directory. With the default maxFileAge,
    # Spark would skip a file whose modification time is over a week older than the newest file's.
    return (
        spark.readStream.schema(schema_of(name))
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
