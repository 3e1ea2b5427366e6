"""Test that CSV files are either read in full or rejected. The malformed files are synthetic."""

import csv

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv
import pytest

from rare_events.functions.csv_text import MISSING_MARKERS
from rare_events.plans import deliveries, preparation
from rare_events.sources.csv_files import MalformedCsvError, read_typed_csv
from tests import support

TYPES = {"key": "string", "note": "string", "flag": "int"}


def read(spark, folder, content: str, **options):
    (folder / "sent.csv").write_bytes(content.encode())
    return read_typed_csv(spark, str(folder), TYPES, **options)


@pytest.mark.parametrize("first", ["a,one line,1\n", 'a,"two\nlines",1\n'])
@pytest.mark.parametrize(
    "malformed",
    ["b,x,1,extra\n", "b,x,,\n", 'b,"open,1\n', 'b,x,"1', 'b,"open,1\nc,"open,1\n'],
)
def test_malformed_record_raises_with_file_name_even_on_count(
    spark, tmp_path, first, malformed
):
    with pytest.raises(Exception, match=r"sent\.csv"):
        read(spark, tmp_path, f"key,note,flag\n{first}{malformed}").count()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("note", ['a "b", c', '\n"\n\nx,y\n'])
def test_pads_short_records_and_preserves_quoted_fields(
    spark, tmp_path, line_end, note
):
    rows = [("1e5", note, 1), ("#2", note), ("3",), ("4", note * 3000), ("5", None, 0)]
    with (tmp_path / "sent.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([list(TYPES), *rows])
    actual = read_typed_csv(spark, str(tmp_path), TYPES).collect()
    assert list(map(tuple, actual)) == [(*row, None, None)[:3] for row in rows]


def test_rejects_embedded_newlines_when_multi_line_is_disabled(spark, tmp_path):
    with pytest.raises(MalformedCsvError, match=r"sent\.csv"):
        read(spark, tmp_path, 'key,note\na,"two\nlines"\n', multi_line=False)


def test_infers_extra_column_types_from_all_values(spark, tmp_path):
    df = read(
        spark, tmp_path, "key,lanes,code,word,none\n1,3,03,3,NA\n2,3.0,3,three,\n"
    )
    assert [dtype for _, dtype in df.dtypes] == [
        "string",
        "double",
        "bigint",
        "string",
        "string",
    ]
    assert df.select("lanes", "code").distinct().collect() == [(3.0, 3)]


def test_vehicle_csv_supports_multi_line_fields(spark, small_dir, tmp_path):
    vehicle = support.read(small_dir, "vehicle")
    notes = pc.binary_join_element_wise("\nnote", vehicle["generic_make_model"], "\n")
    vehicle = support.with_column(vehicle, "generic_make_model", notes.to_pylist())
    pyarrow.csv.write_csv(vehicle, tmp_path / "any name.csv")
    actual_df = deliveries.read_vehicle_csv(spark, str(tmp_path))
    support.assert_same_rows(actual_df, vehicle.select(actual_df.columns))


def test_edge_case_files_yield_one_row_per_collision(spark, awkward_dir, tmp_path):
    tables = {
        name: support.read(awkward_dir, name)
        for name in ("collision", "casualty", "vehicle")
    }
    for name, table in tables.items():
        pyarrow.csv.write_csv(table, tmp_path / f"{name}.csv")
    actual = preparation.scan_linked_csv(spark, str(tmp_path)).toArrow()
    assert len(actual) == len(tables["collision"])

    key = pc.field("collision_index")
    has_valid_key = key.is_valid() & ~key.isin(pa.array(MISSING_MARKERS))
    expected = support.run_reference_sql(awkward_dir, "model_table")
    support.assert_same_rows(
        actual.filter(has_valid_key), expected.filter(has_valid_key)
    )
