"""Path utilities built on Spark's Hadoop FileSystem API (local, HDFS or an object store)."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def rename_partitions_to_values(
    spark: SparkSession, table_dir: str, column: str
) -> None:
    """Rename a newly written table's `<column>=<value>` partition directories to `<value>`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, table_dir)
    for path in (status.getPath() for status in file_system.listStatus(hadoop_path)):
        name, _, value = path.getName().partition("=")
        if name == column and not file_system.rename(
            path, resolve_hadoop_path(spark, f"{table_dir}/{value}")[1]
        ):
            raise OSError(f"Could not rename '{path.toString()}'.")


def to_pyarrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a fully qualified URI that PyArrow can open inside a task."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return re.sub(
        "^s3[an]:",
        "s3:",
        file_system.makeQualified(hadoop_path).toUri().toASCIIString(),
    )


def list_parquet_files(spark: SparkSession, table_dir: str) -> list[str]:
    """List the part file URIs of a Parquet table, for tasks that read it as a side input."""
    names = sorted(
        path.rpartition("/")[2] for path in glob_paths(spark, f"{table_dir}/part-*")
    )
    base_uri = to_pyarrow_uri(spark, table_dir)
    return [f"{base_uri}/{name}" for name in names]


def read_parquet_file(uri: str) -> pa.Table:
    """Read a file returned by `list_parquet_files` inside a task."""
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as source:
        return pq.ParquetFile(source).read(use_threads=False)
