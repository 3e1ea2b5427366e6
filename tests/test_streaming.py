"""Streaming jobs match batch results regardless of input order, batching or restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rare_events.cli import get_jobs
from rare_events.frames import create_local_dataframe
from rare_events.sources import batch_tables
from rare_events.sources.batch_tables import BatchTable, KeyedTable
from rare_events.streaming.deliveries import LineStore
from rare_events.streaming.runner import Pace
from rare_events.workspace import get_shared_folder
from tests import support
from tests.test_statements import STREAM_STATEMENTS

# Job name -> (streaming source tables, last table written in each micro-batch).
STREAMS = {
    "stream_linked_rollups": (
        ["collision", "casualty", "vehicle"],
        "collision_rollups",
    ),
    "stream_corrected_daily_fatality": (["collision_update"], "daily_counts"),
    "stream_csv_ingest": (["csv_line"], "ledger"),
    "stream_lasso_scoring": (["collision_update"], "scores"),
    "stream_score_monitor": (["score_log"], "weekly_counts"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_shuffled_stream_matches_batch_after_restart(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    source_tables, last_written_table = STREAMS[name]
    data_dir = support.copy_data_with_overrides(
        awkward_dir, tmp_path / "in", **dict.fromkeys(source_tables)
    )
    output_dir = str(tmp_path / "out")

    def write_input_chunk(chunk_index: int):
        for table_name in source_tables:
            table = support.read(awkward_dir, table_name)
            shuffled_indices = np.random.default_rng(6).permutation(len(table))
            table_dir = tmp_path / "in" / f"{table_name}.parquet"
            table_dir.mkdir(exist_ok=True)
            pq.write_table(
                table.take(shuffled_indices[chunk_index::3]),
                table_dir / f"{chunk_index}.parquet",
            )

    def run_job():
        return get_jobs()[name](spark, data_dir, output_dir, Pace(files_per_batch=1))

    def write_then_fail(table, df, batch, original_write=BatchTable.write):
        result = original_write(table, df, batch)
        if table.path.startswith(f"{output_dir}/{last_written_table}"):
            raise RuntimeError(
                "stopped after the last write, before the batch was committed"
            )
        return result

    write_input_chunk(0)
    assert run_job().count() > 0
    write_input_chunk(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(BatchTable, "write", write_then_fail)
        run_job()
    write_input_chunk(2)
    expected = support.run_reference_sql(awkward_dir, STREAM_STATEMENTS[name])
    support.assert_same_rows(run_job(), expected)
    support.assert_same_rows(run_job(), expected)
    assert not list(Path(get_shared_folder(spark)).glob("temporary-*"))

    if name == "stream_csv_ingest":
        assert_each_line_is_stored_once(LineStore(spark, output_dir), awkward_dir)


def assert_each_line_is_stored_once(store: LineStore, data_dir: str):
    raw_dfs = {
        name: store.spark.read.parquet(table.path)
        for name, table in store.tables.items()
    }
    pending_rows = store.waiting().collect()
    assert [row[:3] for row in pending_rows] == [("broken", "vehicle.csv", 2)]
    actual = [
        (*row[:3], "rejected")
        for row in raw_dfs.pop("quarantine").collect() + pending_rows
    ]
    for name, df in raw_dfs.items():
        loaded_rows = df.collect()
        actual += [
            (row.folder, f"{name}.csv", row.line_no, "loaded") for row in loaded_rows
        ]
    expected = (
        support.run_reference_sql(data_dir, "csv_ingest").select(range(4)).to_pylist()
    )
    assert sorted(actual) == sorted(tuple(row.values()) for row in expected)


def test_lookup_reads_only_buckets_for_requested_keys(spark, monkeypatch):
    monkeypatch.setattr(batch_tables, "BUCKET_ROWS", 50)
    table = batch_tables.build_lookup_table(
        spark.range(1000).selectExpr("id", "-id AS value"), ["id"]
    )
    matched_df = table.look_up(
        create_local_dataframe(spark, [(3,), (3,), (700,), (5000,)], "id long")
    )
    assert sorted(matched_df.collect()) == [(3, -3), (700, -700)]
    assert len(matched_df.inputFiles()) <= 3 and len(table.read().inputFiles()) == 20


@pytest.mark.parametrize("bucketed", [False, True])
def test_counter_updates_are_idempotent_across_replays_and_snapshots(
    spark, tmp_path, bucketed
):
    schema = "key string, amount long"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], snapshot_every=3, bucketed=bucketed
    )
    assert (table.last_batch(), table.read().collect()) == (None, [])
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        table.add(
            create_local_dataframe(
                spark, [("ab"[batch_id % 2], 1), (None, 10), (None, 5)], schema
            ),
            batch_id,
        )
    assert dict(table.read().collect()) == {"a": 3, "b": 2, None: 75}
    assert dict(table.read(before=2).collect()) == {"a": 1, "b": 1, None: 30}
    assert (tmp_path / "snapshots" / "batch=2").is_dir()
