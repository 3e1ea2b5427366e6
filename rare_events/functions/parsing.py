"""Lenient parsing: invalid numbers, dates and times become null instead of raising an error.

Each cast is guarded by a regex, because Spark's own casts also accept `1d`, `NaN` or `009:05`.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    reverse,
    rint,
    split,
    substring_index,
    when,
)

_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_TIME_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]\z"
_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, number)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces."""
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer literal (no decimal point or exponent) that fits `data_type`."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_whole(text: Column, data_type: str = "int") -> Column:
    """Parse any integer-valued number that fits `data_type`, so `3.0` becomes 3."""
    number = text.try_cast("double")
    is_whole = text.rlike(_NUMBER_PATTERN) & (number == rint(number))
    return coalesce(
        parse_integer(text, data_type), when(is_whole, number.try_cast(data_type))
    )


def hour_of_day(text: Column) -> Column:
    """Extract the hour from a 24-hour `hour:minute` string."""
    return when(
        text.rlike(_TIME_PATTERN), substring_index(text, ":", 1).try_cast("int")
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in `day/month/year` format with a four-digit year."""
    iso_date = concat_ws("-", reverse(split(text, "/")))
    return when(text.rlike(_DATE_PATTERN), iso_date.try_cast("date"))
