"""Shared cluster storage for intermediate results and default outputs.

Everything is stored under `spark.checkpoint.dir`, so data survives executor loss. Intermediate
tables use a scratch subdirectory, which is deleted when the application exits.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rare_events.sources import files

_SCRATCH_FOLDER_NAME = f"scratch-{uuid.uuid4().hex}"
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="rare-events-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for output that outlives the application."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, deleted when the application or enclosing `temporary_tables` exits."""
    if not (folder := _temporary_folder.get()):
        folder = f"{get_shared_folder(spark)}/{_SCRATCH_FOLDER_NAME}"
        file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
    return f"{folder}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a narrow DataFrame, preserving its exact partitioning."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame by writing it to Parquet and reading it back.

    Unlike a checkpoint, this allows column pruning and gives the planner accurate size statistics,
    so it broadcasts the table only if it really is small. A micro-batch passes the main session
    as `read_session`, because its own session may have adaptive query execution disabled.
    """
    spark = read_session or df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Store tables materialized within the block in a temporary directory, deleted on exit."""
    folder = new_shared_path(spark, "temporary")
    token = _temporary_folder.set(folder)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)
