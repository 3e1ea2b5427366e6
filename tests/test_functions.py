"""Test column functions against hand-computed values and Python's built-in parsers."""

import csv
import io
import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType

from rare_events.frames import create_local_dataframe
from rare_events.functions import csv_text, levels, numeric, parsing, temporal
from tests import support


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = create_local_dataframe(
        spark, enumerate(values), f"position int, value {data_type}"
    )
    return [
        row[1]
        for row in sorted(df.select("position", function(col("value"))).collect())
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("function", "valid", "invalid"),
    [
        (
            parsing.parse_number,
            {"-1.5": -1.5, " +.5 ": 0.5, "7.": 7.0, "2E-1": 0.2},
            ["", ".", "1d", "1f", "NaN", "Infinity", "1e999", "1,5", "1\n", "١", None],
        ),
        (
            parsing.parse_whole,
            {"3": 3, "3.0": 3, " -4 ": -4, "1e3": 1000, "2147483647": 2**31 - 1},
            ["2.5", "2147483648", "1e999", "three", None],
        ),
        (
            parsing.parse_integer,
            {"+9223372036854775807": 2**63 - 1, "007": 7},
            ["9223372036854775808", "3.0", "1e3"],
        ),
        (
            parsing.hour_of_day,
            {"05:59": 5, "6:0": 6, "23:59": 23},
            ["24:00", "12:60", "009:05", "08:15:00", " 7:40", "7:40\n", None],
        ),
        (
            parsing.parse_date,
            {
                "6/1/2024": date(2024, 1, 6),
                "29/02/2024": date(2024, 2, 29),
                "1/1/0001": date.min,
            },
            ["29/02/2023", "01/01/0000", "14/06/22", "2024-01-06", "6/1/2024 ", None],
        ),
    ],
)
def test_parsers(spark, ansi, function, valid, invalid):
    with support.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = apply_column_function(spark, function, [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_time_bands(spark):
    bands = apply_column_function(
        spark, temporal.time_band, [0, 5, 6, 9, 10, 15, 16, 19, 20, 23, None], "int"
    )
    names = ["night", "morning_peak", "daytime", "evening_peak", "late_evening"]
    assert bands == [*np.repeat(names, 2), "unknown"]


def test_weekdays(spark):
    dates = [date(2024, 1, day) for day in (1, 5, 6, 7)] + [None]
    assert apply_column_function(spark, temporal.day_of_week, dates, "date") == [
        0,
        4,
        5,
        6,
        None,
    ]
    assert apply_column_function(spark, temporal.is_weekend, dates, "date") == [
        0,
        0,
        1,
        1,
        0,
    ]


def test_utc_week_start_ignores_session_time_zone(spark):
    def to_week_start(column):
        return temporal.utc_week_start(column.cast("timestamp"))

    timestamps = [
        "2024-12-29T23:59:59Z",
        "2024-12-30T00:00:00Z",
        "1969-12-28T23:59:59.5Z",
    ]
    with support.settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        week_starts = apply_column_function(spark, to_week_start, timestamps)
    assert week_starts == [date(2024, 12, 23), date(2024, 12, 30), date(1969, 12, 22)]


def test_format_level_renders_doubles_as_shortest_plain_decimals(spark):
    values = [
        4.0,
        19 / 3,
        0.0,
        -1.0,
        1e-3,
        1 / 7000,
        -1 / 3e9,
        1e7,
        2147483647.5,
        1e-300,
    ]
    values += [
        num / denom for num in range(-3, 40) for denom in (7, 1009, 20446, 33_333_331)
    ]
    actual = apply_column_function(
        spark,
        lambda column: levels.format_level(column, DoubleType()),
        [*values, None, math.nan],
        "double",
    )
    assert actual == [
        *(format(Decimal(repr(value)), "f") for value in values),
        "missing",
        "missing",
    ]


def test_parent_feature_is_the_longest_matching_variable(spark):
    def get_parent(name):
        return levels.parent_feature(
            name, lit(["road_width"]), lit(["road_type", "road"])
        )

    parents = {"road_1": "road", "road_type_2": "road_type", "road_type": "road"}
    parents |= {name: name for name in ("road_width", "roads_1", "Road_1", "road")}
    assert apply_column_function(spark, get_parent, parents) == list(parents.values())


def test_rounding_matches_numpy(spark):
    values = [0.03125, 0.00015, 0.00025, 0.98765, 0.5]
    rounded = apply_column_function(
        spark, lambda value: numeric.round_half_even(value, 4), values, "double"
    )
    assert rounded == list(np.round(values, 4))


@settings(max_examples=15, deadline=None, database=None)
@given(
    records=strategies.lists(
        strategies.lists(
            strategies.text('ab ,"\\é', max_size=6), min_size=1, max_size=5
        ),
        min_size=20,
    ),
    quoting=strategies.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_fields_round_trip(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert (
        apply_column_function(
            spark, csv_text.record_fields, buffer.getvalue().splitlines()
        )
        == records
    )


def test_malformed_csv_lines_parse_to_null(spark):
    # These lines are deliberately malformed for this test.
    lines = ["", '"open', 'a"b', '"a"b', ' "a"', '"a""', None]
    assert apply_column_function(spark, csv_text.record_fields, lines) == [None] * len(
        lines
    )
