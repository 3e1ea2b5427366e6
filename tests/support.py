"""Helpers for building inputs and comparing results."""

import csv
import json
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from rare_events.statements import load_statement

TABLES = (
    "collision",
    "casualty",
    "vehicle",
    "collision_update",
    "csv_line",
    "analysis_run",
    "run_feature",
    "search_candidate",
    "score_log",
)

# Mimic query plans for large tables: disable automatic broadcasts and shuffle partition coalescing.
CLUSTER_LIKE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def read(data_dir, table_name) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def write_tables(folder: Path, tables: dict[str, pa.Table]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def copy_data_with_overrides(
    data_dir: str, folder: Path, **overrides: pa.Table | None
) -> str:
    """Copy a data directory, replacing the given tables and omitting any set to None."""
    tables = {name: read(data_dir, name) for name in TABLES} | overrides
    return write_tables(
        folder, {name: table for name, table in tables.items() if table is not None}
    )


def with_column(table: pa.Table, name: str, values) -> pa.Table:
    field = table.schema.field(name)
    return table.set_column(
        table.schema.get_field_index(name), field, pa.array(values, field.type)
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in (*TABLES, "documents"):
            if Path(path := f"{data_dir}/{name}.parquet").is_file():
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(query))


def run_reference_sql(data_dir: str, statement_name: str) -> pa.Table:
    """Run a job's reference SQL statement in DuckDB and return the result."""
    return run_sql(data_dir, load_statement(statement_name))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row):
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(actual, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for left, right in zip(actual_row, expected_row):
            both_doubles = isinstance(left, float) and isinstance(right, float)
            is_close = both_doubles and math.isclose(
                left, right, rel_tol=1e-9, abs_tol=1e-10
            )
            assert is_close or left == right, f"{actual_row} != {expected_row}"


def read_csv_rows(folder) -> list[dict[str, str]]:
    """Read all rows from the part files of a CSV output directory, in file order."""
    rows = []
    for part_file in sorted(Path(folder).glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def read_json_rows(folder) -> list[dict]:
    part_files = sorted(Path(folder).glob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(score_diffs).mean() + 1) / 2)


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
