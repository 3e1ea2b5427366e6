"""Helpers for running streaming queries with `foreachBatch` sinks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from rare_events.workspace import temporary_tables

_DEDUP_SALT_BUCKETS = 256
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Pace(NamedTuple):
    """Batch size and trigger settings. An `interval` such as "1 minute" keeps the job running."""

    files_per_batch: int = 1000
    interval: str | None = None


def run_stream(
    stream_df: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    settings: Pace,
) -> None:
    """Pass each micro-batch of new or updated rows to `write_batch`, with its batch ID.

    After a restart the last batch may be replayed with the same ID, so `write_batch` must be
    idempotent and overwrite any previous output for that ID.
    """
    spark = stream_df.sparkSession

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark):
            write_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    with _session_defaults(spark, _ROCKSDB_STATE_CONFIG):
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(write_batch_with_cleanup)
            .option("checkpointLocation", f"{output_dir}/progress")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_messages(messages_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate by ID, emitting each message on first arrival. Only IDs are kept in state.

    A first pass is salted by input partition to avoid skew, so the duplicates of a heavily
    repeated message are not all shuffled to one task.
    """
    salted_df = messages_df.withColumn(
        "_lane", spark_partition_id() % _DEDUP_SALT_BUCKETS
    )
    return (
        salted_df.dropDuplicates([id_column, "_lane"])
        .drop("_lane")
        .dropDuplicates([id_column])
    )


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset configs; a query keeps the values it started with."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
