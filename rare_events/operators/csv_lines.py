"""Parse and profile CSV files stored as rows of `folder`, `file_name`, `line_no` and `line_text`.

Line 1 is a file's header. Lines are matched to their header with a salted join, so a large file
is distributed across many tasks and never has to be collected into a single partition.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_repeat,
    array_size,
    array_sort,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    from_json,
    get,
    lit,
    pandas_udf,
    posexplode,
    transform,
    when,
)

from rare_events.frames import quoted
from rare_events.functions.csv_text import (
    FIELD_TYPES,
    infer_field_type,
    record_fields,
    cast_field,
)
from rare_events.functions.levels import MISSING_LEVEL
from rare_events.functions.parsing import parse_integer, parse_number
from rare_events.operators.joins import salted_join
from rare_events.workspace import materialize

FILE_KEYS = ["folder", "file_name"]
NO_HEADER = "no_valid_header"
HEADER_SCHEMA = "folder string, file_name string, header array<string>"


def _is_data_line() -> Column:
    return (col("line_no") > 1) & (col("line_text") != "")


def _string_array_literal(names: Sequence[str]) -> Column:
    """Build a constant string array from one JSON literal instead of one literal per name."""
    return from_json(lit(json.dumps(list(names))), "array<string>")


def parse_first_lines(lines_df: DataFrame) -> DataFrame:
    """Parse line 1 of each file into `header`, which is null if the line is not a valid record."""
    header = record_fields(col("line_text")).alias("header")
    return lines_df.where(col("line_no") == 1).select(*FILE_KEYS, header)


def get_valid_headers(lines_df: DataFrame) -> DataFrame:
    """Return the rows of `parse_first_lines` that have a valid header."""
    return parse_first_lines(lines_df).where(col("header").isNotNull())


def data_lines(lines_df: DataFrame) -> DataFrame:
    """Return the non-empty lines after the header."""
    return lines_df.where(_is_data_line())


def read_records(
    lines_df: DataFrame, headers_df: DataFrame, types: dict[str, str]
) -> DataFrame:
    """Parse data lines and add the columns in `types`, resolved by name from each file's header.

    A column is null if it is missing from the header or the line. `problem` holds the reason a
    line cannot be loaded, and is null for valid lines.
    """
    # Parse all columns of the same type in one loop to keep the generated code small.
    cols_by_type = defaultdict(list)
    for name, dtype in types.items():
        cols_by_type[dtype].append(name)

    def find_positions(dtype: str) -> Column:
        names = _string_array_literal(cols_by_type[dtype])
        return transform(
            names, lambda name: (array_position("header", name) - 1).cast("int")
        )

    def parse_values(dtype: str) -> Column:
        fields = transform(f"_{dtype}", lambda position: get("fields", position))
        typed = transform(
            fields, lambda field: when(field != "", cast_field(field, dtype))
        )
        return when(col("problem").isNull(), typed)

    positions_df = headers_df.select(
        *FILE_KEYS,
        array_size("header").alias("width"),
        *(find_positions(dtype).alias(f"_{dtype}") for dtype in cols_by_type),
    )
    reject_reason = (
        when(col("width").isNull(), NO_HEADER)
        .when(col("fields").isNull(), "broken_quoting")
        .when(array_size("fields") > col("width"), "too_many_fields")
    )
    column_exprs = (
        f"_{dtype}[{cols_by_type[dtype].index(name)}] AS {quoted(name)}"
        for name, dtype in types.items()
    )
    return (
        _with_fields(salted_join(lines_df, positions_df, FILE_KEYS, "line_no", "left"))
        .withColumn("problem", reject_reason)
        .withColumns({f"_{dtype}": parse_values(dtype) for dtype in cols_by_type})
        .selectExpr(*lines_df.columns, "problem", *column_exprs)
    )


def _with_fields(lines_df: DataFrame) -> DataFrame:
    # The generator blocks predicate pushdown, so later filters cannot cause a line to be re-parsed.
    return lines_df.withColumn(
        "fields", explode(array(record_fields(col("line_text"))))
    )


def validate_folders(
    lines_df: DataFrame, required: dict[str, Sequence[str]]
) -> DataFrame:
    """Return `status`, `absent_columns`, `data_lines`, `folder_ok` per folder and required file."""
    header = when(col("line_no") == 1, record_fields(col("line_text")))
    required_cols = coalesce(
        *(
            when(col("file_name") == name, _string_array_literal(cols))
            for name, cols in required.items()
        )
    )
    missing_cols = array_join(array_sort(array_except(required_cols, header)), ",")
    required_file = when(col("file_name").isin(*required), col("file_name"))
    # Grouping by the header check's result keeps this a plain hash aggregate of counts.
    counts_df = lines_df.groupBy(
        "folder", required_file.alias("found"), missing_cols.alias("absent")
    ).agg(count_if(_is_data_line()).alias("lines"))
    is_same_file = col("found").eqNullSafe(col("file_name"))
    file_missing_cols = F.max(when(is_same_file, col("absent")))
    status = (
        when(~bool_or(is_same_file), "missing_file")
        .when(file_missing_cols.isNull(), "bad_header")
        .when(file_missing_cols != "", "missing_columns")
        .otherwise("ok")
    )
    folder_ok = bool_and(col("status") == "ok").over(Window.partitionBy("folder"))
    return (
        counts_df.withColumn("file_name", explode(lit(list(required))))
        .groupBy(*FILE_KEYS)
        .agg(
            status.alias("status"),
            when(file_missing_cols != "", file_missing_cols).alias("absent_columns"),
            F.sum(when(is_same_file, col("lines")).otherwise(0)).alias("data_lines"),
        )
        .withColumn("folder_ok", folder_ok)
    )


def _explode_fields(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Explode valid lines into `position` and `field`, padding short lines to the header width."""
    widths_df = headers_df.select(*FILE_KEYS, array_size("header").alias("width"))
    pad_length = col("width") - array_size("fields")
    return (
        _with_fields(salted_join(lines_df, widths_df, FILE_KEYS, "line_no"))
        .where(pad_length >= 0)
        .withColumn("fields", concat("fields", array_repeat(lit(""), pad_length)))
        .select(*FILE_KEYS, posexplode("fields").alias("position", "field"))
    )


def infer_types(
    lines_df: DataFrame, headers_df: DataFrame, always_text: Sequence[str]
) -> DataFrame:
    """Infer, per file and column, the narrowest type that fits all values in the valid lines.

    Columns in `always_text`, such as keys, are typed as strings even if their values are numeric.
    """
    stats_df = (
        _explode_fields(lines_df, headers_df)
        .withColumn("kind", infer_field_type(col("field")))
        .groupBy(*FILE_KEYS, "position")
        .agg(
            count("kind").alias("n_values"),
            (count("*") - count("kind")).alias("n_missing"),
            F.max("kind").alias("kind"),
        )
    )
    type_name = lit(list(FIELD_TYPES))[col("kind")]
    inferred_type = when(col("column_name").isin(*always_text), "string").otherwise(
        type_name
    )
    return (
        headers_df.select(
            *FILE_KEYS, posexplode("header").alias("position", "column_name")
        )
        .join(stats_df, [*FILE_KEYS, "position"], "left")
        .fillna(0)
        .select(
            *FILE_KEYS,
            (col("position") + 1).alias("column_no"),
            "column_name",
            "n_values",
            "n_missing",
            inferred_type.alias("inferred_type"),
        )
    )


def count_category_levels(
    lines_df: DataFrame, headers_df: DataFrame, skip: Sequence[str]
) -> DataFrame:
    """Compute `n_rows` and `n_folders` per file name, `column_name` and `level`.

    Levels are normalized using the column type inferred for each file, so `3`, `03` and `3.0` are
    one level in a numeric column and three in a string column. If a column name is duplicated,
    only its first occurrence is counted.
    """
    column_keys = [*FILE_KEYS, "position"]
    field = col("field")
    counts_df = (
        _explode_fields(lines_df, headers_df).groupBy(*column_keys, field).count()
    )
    values_df = materialize(counts_df.withColumn("own", infer_field_type(field)))
    columns_df = headers_df.select(
        "*", posexplode("header").alias("position", "column_name")
    )
    is_first = array_position("header", col("column_name")) == col("position") + 1
    selected_df = columns_df.where(is_first & ~col("column_name").isin(*skip)).drop(
        "header"
    )
    types_df = (
        values_df.groupBy(column_keys)
        .agg(F.max("own").alias("kind"))
        .join(selected_df, column_keys)
    )
    level = (
        when(col("own").isNull(), MISSING_LEVEL)
        .when(col("kind") == FIELD_TYPES.index("string"), field)
        .when(
            col("kind") == FIELD_TYPES.index("integer"),
            parse_integer(field).cast("string"),
        )
        .otherwise(pandas_udf(_format_decimals, "string")(parse_number(field)))
    )
    return (
        salted_join(values_df, types_df, column_keys, "field")
        .groupBy("file_name", "column_name", level.alias("level"))
        .agg(
            F.sum("count").alias("n_rows"), count_distinct("folder").alias("n_folders")
        )
    )


def _format_decimals(numbers: pd.Series) -> pd.Series:
    # Before version 19, Java formats some doubles, such as 2e23, with more digits than necessary.
    return numbers.map(lambda x: np.format_float_positional(x + 0.0, trim="-"))
