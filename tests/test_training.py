"""Packed training rows are distributed evenly across tasks and read in batches of bounded size."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from rare_events.models.training import TrainingData, read_records
from rare_events.operators.columns import VariableRoles
from rare_events.operators.preprocess import summarise_variables
from tests import support

NUM_ROWS = 40_000


@pytest.fixture(scope="module")
def data(spark):
    skewed_df = spark.range(0, 8 * NUM_ROWS, 1, 8).filter(f"id < {NUM_ROWS}")
    df = skewed_df.selectExpr(
        "if(id % 2 = 0, id, NULL) AS key",
        "id % 7 AS part",
        "int(id % 9 = 0) AS y",
        "id AS size",
    )
    return TrainingData(df, VariableRoles(("size",)), "key", "y", "part")


def collect_parts_by_task(data: TrainingData) -> list[list[int]]:
    record_type = data.record_type

    def extract_parts(batches):
        for records in read_records(batches, record_type):
            yield pa.record_batch({"parts": [records["part"].tolist()]})

    return [
        row.parts
        for row in data.blocks.mapInArrow(extract_parts, "parts array<long>").collect()
    ]


def test_skewed_input_is_balanced_across_cores(spark, data):
    row_counts = list(map(len, collect_parts_by_task(data)))
    num_cores = spark.sparkContext.defaultParallelism
    assert sum(row_counts) == NUM_ROWS
    assert row_counts == pytest.approx([NUM_ROWS / num_cores] * num_cores, rel=0.1)


def test_partitions_are_read_in_bounded_batches(spark, data):
    def get_batch_sizes(batches):
        yield pa.record_batch(
            {"bytes": pa.array([batch.nbytes for batch in batches], pa.int64())}
        )

    blocks_df = data.blocks
    with support.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        batch_sizes = [
            row.bytes
            for row in blocks_df.mapInArrow(get_batch_sizes, "bytes long").collect()
        ]
    assert sum(batch_sizes) >= NUM_ROWS * data.record_type.itemsize
    assert max(batch_sizes) < 25_000


def test_rows_are_sorted_by_part_within_each_task(data):
    for parts in collect_parts_by_task(data):
        assert parts == sorted(parts) and set(parts) == set(range(7))


def test_categories_are_aggregated_before_string_formatting(spark, capsys):
    shares = [0.0, -0.0, None, math.nan, 1e-7, 1e-7]
    rows = zip(range(6), [0, 1] * 3, shares, ["missing", None, "a"] * 2)
    df = spark.createDataFrame(list(rows), "key int, y int, share double, word string")
    roles = VariableRoles(categorical=("share", "word"))
    subset = TrainingData(df, roles, "key", "y").subset()
    feature_names = [feature.name for feature in subset.encoding.features()]
    assert subset.class_sizes == (3, 3)
    assert list(zip(feature_names, subset.level_class_sizes.tolist())) == [
        ("share_-0.0", [0, 1]),
        ("share_0.0", [1, 0]),
        ("share_0.0000001", [1, 1]),
        ("share_missing", [1, 1]),
        ("word_a", [1, 1]),
        ("word_missing", [2, 2]),
    ]
    summarise_variables(df, roles, "key", "y").explain("cost")
    plan = capsys.readouterr().out
    assert "format_number" in plan
    assert "format_number" not in plan.partition("Aggregate [")[2].partition("\n")[2]


def test_subset_selection_has_low_memory_overhead(spark):
    column_names = tuple(f"x{i}" for i in range(26))
    column_exprs = (f"(id + {i}) % 10 AS {name}" for i, name in enumerate(column_names))
    df = spark.range(100).selectExpr("id", "int(id % 2) AS y", *column_exprs)
    data = TrainingData(df, VariableRoles(categorical=column_names), "id", "y")
    subset = data.subset()
    batches = data.blocks.toArrow().to_batches() * 500
    (records,) = read_records(batches, data.record_type)
    tracemalloc.start()
    try:
        block = subset.select(records)
        assert tracemalloc.get_traced_memory()[1] < 1.5 * records.nbytes
    finally:
        tracemalloc.stop()
    assert np.array_equal(block.slots, records["slots"].T)
    assert np.array_equal(block.labels, records["label"])


def test_records_are_rechunked_across_blocks_and_batches():
    blocks = [values.tobytes() for values in np.split(np.arange(24), [1, 3, 4, 17])]
    batch = pa.record_batch({"block": blocks})
    chunks = list(read_records([batch[1:3], batch[:0], batch[3:]], np.dtype(int), 5))
    assert list(map(len, chunks)) == [5, 5, 5, 5, 3]
    assert list(np.concatenate(chunks)) == list(range(1, 24))
