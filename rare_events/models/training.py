"""Training data that is prepared once and reused across fits.

Every row belongs to one numbered part, such as a fold, year or region. Each fit selects the parts
it trains on. Its means, standard deviations, levels and class counts are pooled only from those
parts' summaries, which prevents data leakage and avoids copying or re-encoding rows for each fit.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from rare_events.frames import collect_bounded, quoted
from rare_events.models.arrays import take_unchecked
from rare_events.models.encoding import Encoding, variables_struct
from rare_events.operators.columns import VariableRoles
from rare_events.operators.preprocess import summarise_variables
from rare_events.workspace import checkpoint

PART, LABEL, ROW_HASH = "_part", "_label", "_hash"
BLOCK_ROWS = 65_536
PARTITION_ROWS = 1_000_000
# Spark sends 10,000 values per Arrow batch, so large blocks would load a whole partition at once.
_BLOCK_BYTES = 1024
MAX_SUMMARY_ROWS = 2_000_000
_ROWS_IN_CACHE = 2048


def row_hash(key: str) -> Column:
    """Hash the key column. All random draws for a row are derived from this hash."""
    return xxhash64(key)


class RowBlock(NamedTuple):
    """A batch of rows for one fit, with rows along the last axis of each array."""

    labels: np.ndarray
    hashes: np.ndarray
    numbers: np.ndarray
    slots: np.ndarray


@dataclass(frozen=True, eq=False)
class TrainingSubset:
    """The encoding and class counts for one fit, and the indices tasks use to select its data."""

    parts: tuple[int, ...]
    encoding: Encoding
    class_sizes: tuple[int, int]
    level_class_sizes: np.ndarray
    numeric_lines: list[int]
    categorical_lines: list[int]
    own_slots: np.ndarray

    @property
    def has_both_classes(self) -> bool:
        return min(self.class_sizes) > 0

    def positions(self, records: np.ndarray) -> np.ndarray:
        """Return the indices of the packed records that belong to this subset."""
        return np.flatnonzero(np.isin(records["part"], self.parts))

    def select(self, records: np.ndarray) -> RowBlock:
        """Select this subset's rows from packed records and remap slots to its encoding."""
        indices = self.positions(records)
        width = self.encoding.width
        slot_map = self.own_slots.astype(np.min_scalar_type(width))
        block = RowBlock(
            np.empty(len(indices), np.intp),
            np.empty(len(indices), np.uint64),
            np.empty((len(self.numeric_lines), len(indices))),
            np.empty((len(self.categorical_lines), len(indices)), slot_map.dtype),
        )
        for start in range(0, len(indices), _ROWS_IN_CACHE):
            span = slice(start, start + _ROWS_IN_CACHE)
            chunk = records.take(indices[span])
            block.labels[span], block.hashes[span] = chunk["label"], chunk["hash"]
            block.numbers[:, span] = chunk["numbers"].T[self.numeric_lines]
            block.slots[:, span] = take_unchecked(
                slot_map, chunk["slots"].T[self.categorical_lines]
            )
        return block


class TrainingData:
    """Materialized rows with a 0/1 label, summarised per part and packed for repeated passes.

    `part_col` names a non-null integer column. If omitted, all rows belong to part 0.
    """

    def __init__(
        self,
        df: DataFrame,
        roles: VariableRoles,
        key: str,
        label_col: str,
        part_col: str | None = None,
    ):
        self.roles = roles
        self.rows = df.select(
            (col(part_col) if part_col else lit(0)).cast("long").alias(PART),
            col(label_col).alias(LABEL),
            row_hash(key).alias(ROW_HASH),
            *map(quoted, roles.variables),
        )
        summary_df = summarise_variables(self.rows, roles, PART, LABEL)
        description = "levels to encode; an identifier may be among the variables"
        self._summaries = defaultdict(list)
        for row in collect_bounded(
            summary_df, MAX_SUMMARY_ROWS, description
        ).to_pylist():
            self._summaries[row[PART]].append(row)
        self.parts = sorted(self._summaries)
        self._packing = _fit_encoding(self._lines(self.parts), roles)
        self.record_type = np.dtype(
            [
                ("part", np.int64),
                ("hash", np.uint64),
                ("numbers", np.float64, (len(self._packing.scales),)),
                (
                    "slots",
                    np.min_scalar_type(self._packing.width),
                    (len(self._packing.levels),),
                ),
                ("label", np.int8),
            ],
            align=True,
        )

    def subset(
        self, parts: Iterable[int] | None = None, exclude: Collection[str] = ()
    ) -> TrainingSubset:
        """Build the subset for `parts` (default: all), omitting the variables in `exclude`."""
        parts = tuple(self.parts if parts is None else parts)
        summaries = self._lines(parts)
        included = [row for row in summaries if row["variable"] not in exclude]
        encoding = _fit_encoding(included, self.roles)
        slot_lookup = {
            feature[1:]: slot for slot, feature in enumerate(encoding.features())
        }
        class_counts = np.zeros((encoding.width, 2), np.int64)
        for row in included:
            if row["level"] is not None:
                class_counts[
                    slot_lookup[row["variable"], row["level"]]
                ] += _count_classes([row])
        full_encoding = self._packing
        return TrainingSubset(
            parts,
            encoding,
            self.class_sizes(parts),
            class_counts[len(encoding.scales) :],
            [list(full_encoding.scales).index(name) for name in encoding.scales],
            [list(full_encoding.levels).index(name) for name in encoding.levels],
            np.array(
                [
                    slot_lookup.get(f[1:], encoding.width)
                    for f in full_encoding.features()
                ],
                np.intp,
            ),
        )

    def class_sizes(self, parts: Iterable[int]) -> tuple[int, int]:
        """Return the negative and positive row counts for the given parts."""
        first_variable = self.roles.variables[0]
        return _count_classes(
            [row for row in self._lines(parts) if row["variable"] == first_variable]
        )

    @cached_property
    def blocks(self) -> DataFrame:
        """The rows packed into binary `block`s of `record_type`, readable without conversion.

        Every pass waits for its slowest task, so the rows are repartitioned once, evenly and into
        full waves of tasks, regardless of the input layout. Each partition is sorted by part, so a
        fit that uses few parts reads contiguous rows.
        """
        full_encoding = self._packing
        record_type = self.record_type
        block_bytes = (
            max(1, _BLOCK_BYTES // record_type.itemsize) * record_type.itemsize
        )

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                numbers, slots = full_encoding.read(batch["inputs"])
                records = np.zeros(len(batch), record_type)
                records["numbers"], records["slots"] = numbers.T, slots.T
                for field, column in (
                    ("part", PART),
                    ("hash", ROW_HASH),
                    ("label", LABEL),
                ):
                    records[field] = batch[column].to_numpy()
                packed = records.tobytes()
                blocks = [
                    packed[i : i + block_bytes]
                    for i in range(0, len(packed), block_bytes)
                ]
                yield pa.record_batch({"block": pa.array(blocks, pa.binary())})

        inputs = variables_struct(self.rows, self.roles).alias("inputs")
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        n_waves = math.ceil(
            sum(self.class_sizes(self.parts)) / (n_cores * PARTITION_ROWS)
        )
        df = self.rows.select(PART, ROW_HASH, LABEL, inputs)
        df = df.repartition(n_cores * max(n_waves, 1), ROW_HASH, "inputs")
        sorted_df = df.sortWithinPartitions(PART, ROW_HASH)
        return checkpoint(sorted_df.mapInArrow(pack_batches, "block binary"))

    def _lines(self, parts: Iterable[int]) -> list[dict]:
        return [row for part in parts for row in self._summaries.get(part, ())]


def read_records(
    batches: Iterable[pa.RecordBatch], record_type: np.dtype, max_rows: int = BLOCK_ROWS
) -> Iterator[np.ndarray]:
    """Rebatch a partition of `TrainingData.blocks` into arrays of at most `max_rows` records."""
    max_bytes = max_rows * record_type.itemsize
    buffer = bytearray()
    for batch in batches:
        data = _concatenated_bytes(batch["block"])
        while len(buffer) + len(data) >= max_bytes:
            free_bytes = max_bytes - len(buffer)
            buffer += data[:free_bytes]
            yield np.frombuffer(buffer, record_type)
            buffer, data = bytearray(), data[free_bytes:]
        buffer += data
    if buffer:
        yield np.frombuffer(buffer, record_type)


def _concatenated_bytes(blocks: pa.Array) -> memoryview:
    """Return a view of the blocks' bytes, which Arrow stores contiguously."""
    if not len(blocks):
        return memoryview(b"")
    blocks = blocks.cast(pa.large_binary())
    _, offsets, content = blocks.buffers()
    bounds = np.frombuffer(offsets, np.int64)[blocks.offset :]
    return memoryview(content)[bounds[0] : bounds[len(blocks)]]


def _count_classes(summaries: list[dict]) -> tuple[int, int]:
    n_positive = sum(row["n_positive"] for row in summaries)
    return sum(row["n_rows"] for row in summaries) - n_positive, n_positive


def _fit_encoding(summaries: list[dict], roles: VariableRoles) -> Encoding:
    numeric_summaries = defaultdict(list)
    levels = defaultdict(set)
    for row in summaries:
        if row["level"] is not None:
            levels[row["variable"]].add(row["level"])
        else:
            numeric_summaries[row["variable"]].append(row)
    return Encoding(
        {
            name: _pooled_mean_std(numeric_summaries[name])
            for name in roles.numeric
            if any(row["n_values"] for row in numeric_summaries[name])
        },
        {name: sorted(levels[name]) for name in roles.categorical if name in levels},
    )


def _pooled_mean_std(summaries: list[dict]) -> tuple[float, float]:
    """Pool per-part `moment_aggs` into the mean and the population std after mean imputation."""
    n_rows = sum(row["n_rows"] for row in summaries)
    summaries = [row for row in summaries if row["n_values"]]
    min_value = min(row["low"] for row in summaries)
    if min_value == max(row["high"] for row in summaries):
        return min_value, 0.0
    n_values = sum(row["n_values"] for row in summaries)
    mean = math.fsum(row["n_values"] * row["mean"] for row in summaries) / n_values
    sum_of_squares = math.fsum(
        row["squares"] + row["n_values"] * (row["mean"] - mean) ** 2
        for row in summaries
    )
    return mean, math.sqrt(sum_of_squares / n_rows)
