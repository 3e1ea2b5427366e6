"""Parquet tables that are written in numbered batches, so that a repeated batch does no harm.

Each batch has a partition folder of its own. Writing a batch again replaces that folder, and
readers see only folders that Spark has marked as complete.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from rare_events.operators.upsert import (
    get_latest_records,
    upsert_rows,
    null_safe_semi_join,
)
from rare_events.sources import files
from rare_events.workspace import materialize, new_scratch_path

BUCKET_ROWS = 65_536
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


class BatchTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batches(self, before: int | None = None) -> list[int]:
        """The numbers of the complete batches, rising."""
        markers = files.glob_paths(self.spark, f"{self.path}/batch=*/_SUCCESS")
        numbers = (
            int(re.search(r"=(-?\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return sorted(number for number in numbers if before is None or number < before)

    def write(self, rows: DataFrame, batch: int) -> DataFrame:
        """Store one batch and return its stored rows."""
        path = f"{self.path}/batch={batch}"
        rows.select(self.schema.names).write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
            path, "overwrite"
        )
        return self.spark.read.schema(self.schema).parquet(path)

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """The rows of the given batches, or of all, with their number in a `batch` column."""
        numbers = self.batches() if batches is None else batches
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add("batch", "long")
        )
        if not numbers:
            return reader.parquet().limit(0)
        paths = (f"{self.path}/batch={number}" for number in numbers)
        return reader.option("basePath", self.path).parquet(*paths)


class BucketedTable(BatchTable):
    """A table whose batches are laid out by key, so that a few keys cost a few small files.

    The number of buckets follows a batch's size and is part of its path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def write(self, rows: DataFrame, batch: int) -> DataFrame:
        """Store one batch and return its rows."""
        rows = materialize(rows.select(self.schema.names), self.spark)
        buckets = max(1, math.ceil(rows.count() / BUCKET_ROWS))
        placed = rows.withColumns(
            {"buckets": lit(buckets), "bucket": self._bucket(buckets)}
        )
        writer = placed.repartition("bucket").write.options(**_SUCCESS_MARKER_OPTIONS)
        writer.parquet(f"{self.path}/batch={batch}", "overwrite", ["buckets", "bucket"])
        return rows

    def look_up(self, records: DataFrame, batch: int = 0) -> DataFrame:
        """A batch's rows with the keys of some stored records. Other buckets are never opened."""
        paths = []
        for layout in files.glob_paths(
            self.spark, f"{self.path}/batch={batch}/buckets=*"
        ):
            touched = records.select(
                self._bucket(int(layout.rpartition("=")[2]))
            ).distinct()
            paths += (f"{layout}/bucket={bucket}" for (bucket,) in touched.collect())
        present = (path for path in paths if files.exists(self.spark, path))
        stored = self.spark.read.schema(self.schema).parquet(*present)
        return null_safe_semi_join(
            stored, records.select(self.keys).distinct(), self.keys
        )

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(*self.keys), buckets)


def build_lookup_table(rows: DataFrame, keys: Sequence[str]) -> BucketedTable:
    """Compute static rows once, for a stream's batches to look their keys up in."""
    spark = rows.sparkSession
    table = BucketedTable(spark, new_scratch_path(spark, "lookup"), rows.schema, keys)
    table.write(rows, 0)
    return table


class KeyedTable:
    """A table with one row per key: a snapshot, and the batches of rows changed since.

    An upsert writes only the changed rows. Every `snapshot_every` batches they are folded into
    a new snapshot, which keeps reads short; older folders are then no longer read. Snapshots of a
    `bucketed` table are laid out by key, so that a look-up reads only a small part of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        snapshot_every: int = 32,
        bucketed: bool = False,
    ):
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self._changes = BatchTable(spark, f"{path}/changes", schema)
        snapshots = spark, f"{path}/snapshots", self._changes.schema
        self._snapshots = (
            BucketedTable(*snapshots, keys) if bucketed else BatchTable(*snapshots)
        )

    def last_batch(self) -> int | None:
        """The number of the newest complete batch; None if nothing is stored yet."""
        return max(self._snapshots.batches() + self._changes.batches(), default=None)

    def next_batch(self) -> int:
        """The number for a new batch. A batch that was never completed gives up its number."""
        last = self.last_batch()
        return 0 if last is None else last + 1

    def read(self, before: int | None = None) -> DataFrame:
        """The current rows, or the rows as they stood before a batch."""
        snapshot, changes = self._live_batches(before)
        return self._merged(
            self._snapshots.read(snapshot), self._changes.read(changes), changes
        )

    def look_up(self, records: DataFrame, before: int | None = None) -> DataFrame:
        """The rows of `read` that have the keys of some stored records."""
        snapshot, changes = self._live_batches(before)
        if snapshot and isinstance(self._snapshots, BucketedTable):
            stored = self._snapshots.look_up(records, *snapshot)
        else:
            stored = null_safe_semi_join(
                self._snapshots.read(snapshot), records, self.keys
            )
        changed = null_safe_semi_join(self._changes.read(changes), records, self.keys)
        return self._merged(stored, changed, changes)

    def replace(self, rows: DataFrame, batch: int) -> None:
        """Make `rows` the whole table."""
        self._snapshots.write(rows, batch)

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Replace or insert rows, at most one per key."""
        self._changes.write(rows, batch)
        if len(self._live_batches(batch + 1)[1]) >= self.snapshot_every:
            self.replace(self.read(batch + 1), batch)

    def add(self, amounts: DataFrame, batch: int) -> None:
        """Add amounts to the table's counters, which are all its columns other than the keys.

        The sums start from the rows before this batch, so a repeated batch counts once.
        """
        counters = [
            name for name in self._changes.schema.names if name not in self.keys
        ]
        if any(self._live_batches(batch)):
            amounts = amounts.unionByName(self.look_up(amounts, batch))
        totals = amounts.groupBy(self.keys).agg(
            *(F.sum(name).alias(name) for name in counters)
        )
        self.upsert(totals, batch)

    def _merged(
        self, stored: DataFrame, changed: DataFrame, changes: list[int]
    ) -> DataFrame:
        stored = stored.select(self._changes.schema.names)
        if len(changes) > 1:
            changed = get_latest_records(changed, self.keys, ["batch"])
        return (
            upsert_rows(stored, changed.drop("batch"), self.keys) if changes else stored
        )

    def _live_batches(self, before: int | None) -> tuple[list[int], list[int]]:
        snapshot = self._snapshots.batches(before)[-1:]
        changes = self._changes.batches(before)
        return snapshot, [
            batch for batch in changes if not snapshot or batch > snapshot[0]
        ]
