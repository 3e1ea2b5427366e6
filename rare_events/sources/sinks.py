"""Output sinks. Each writes a directory of part files, overwriting previous or partial output."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql.functions import concat, lit, lower, translate

from rare_events.sources import files
from rare_events.workspace import materialize

_CSV_OPTIONS = {"header": True, "escape": '"'}
_WRITE_OPTIONS = {
    "csv": _CSV_OPTIONS
    | {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False},
    "json": {"ignoreNullFields": True},
}
# Use a null marker that never occurs in the data so quoted empty strings are not read as null.
_READ_OPTIONS = {
    "csv": _CSV_OPTIONS | {"multiLine": True, "nullValue": "\0"},
    "json": {},
}


def model_slug(model: str) -> str:
    """Return the model name in lowercase with underscores, URL-encoded for use in a file name."""
    return quote(model.lower().replace(" ", "_"), safe="()")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet and return the written rows."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partitions_df: DataFrame) -> None:
    """Overwrite the given Parquet partitions with `df`, truncating those with no new rows.

    `partitions_df` must contain only the partition column, with values that need no path escaping.
    """
    spark, (column,) = df.sparkSession, partitions_df.columns
    empty_writer = df.drop(column).limit(0).write.mode("overwrite")
    if files.exists(spark, path):
        existing_df = (
            spark.read.schema(df.schema)
            .parquet(path)
            .join(partitions_df, column, "left_semi")
        )
        stale_partitions_df = existing_df.select(column).subtract(
            df.select(column).distinct()
        )
        for (value,) in materialize(stale_partitions_df).toLocalIterator():
            empty_writer.parquet(f"{path}/{column}={value}")
    else:
        # Write a placeholder partition so the table is readable even when empty.
        empty_writer.parquet(f"{path}/{column}=none")
    writer = df.hint("rebalance", column).write.mode("overwrite").partitionBy(column)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write CSV with a header, without trimming or rounding, and return the written rows."""
    _build_writer(df, "csv").save(path)
    return _build_reader(df, "csv").load(path)


def write_report(
    df: DataFrame, path: str, order_by: Sequence[Column | str], headers: dict
) -> None:
    """Write a sorted CSV report; `headers` maps each column to its title.

    A small report produces one file; a large one produces globally sorted part files.
    """
    write_csv(df.orderBy(*order_by).select(*headers).toDF(*headers.values()), path)


def write_predictions(df: DataFrame, output_dir: str, model: str) -> DataFrame:
    """Write `predictions_<model>` as CSV and return the written rows."""
    return write_csv(df, f"{output_dir}/predictions_{model_slug(model)}")


def write_metrics(df: DataFrame, output_dir: str, model: str) -> DataFrame:
    """Write `metrics_<model>` as JSON Lines, omitting null fields, and return the written rows."""
    path = f"{output_dir}/metrics_{model_slug(model)}"
    _build_writer(df, "json").save(path)
    return _build_reader(df, "json").load(path)


def write_per_model(
    df: DataFrame, output_dir: str, name: str, file_format: str
) -> DataFrame:
    """Write `<name>/<name>_<model>` for each model and return the written rows.

    A single write overwrites the whole output, so removed models leave no stale directories.
    """
    path = f"{output_dir}/{name}"
    folder = concat(lit(f"{name}_"), translate(lower("model"), " ", "_"))
    _build_writer(df.withColumn("folder", folder), file_format).partitionBy(
        "folder"
    ).save(path)
    files.rename_partitions_to_values(df.sparkSession, path, "folder")
    return _build_reader(df, file_format).load(path, recursiveFileLookup=True)


def _build_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    return (
        df.write.mode("overwrite")
        .format(file_format)
        .options(**_WRITE_OPTIONS[file_format])
    )


def _build_reader(df: DataFrame, file_format: str) -> DataFrameReader:
    reader = df.sparkSession.read.schema(df.schema)
    return reader.format(file_format).options(**_READ_OPTIONS[file_format])
