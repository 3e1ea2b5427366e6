"""Field parsing for raw CSV lines read as rows, where each file has its own header."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from rare_events.functions.parsing import parse_integer, parse_number, parse_whole

# Null markers written by spreadsheets and data tools, matched against the entire field.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Inferable column types, ordered from narrowest to widest.
FIELD_TYPES = ("empty", "integer", "double", "string")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_MISSING_PATTERN = (
    r"\A(?:" + "|".join(rf"\Q{marker}\E" for marker in MISSING_MARKERS) + r")\z"
)


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def record_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields; null if it is empty or has malformed quotes."""
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1)
    return (
        when(line == "", None)
        .when(~line.contains('"'), split(line, ","))
        .when(line.rlike(_RECORD_PATTERN), transform(fields, _unquote))
    )


def null_if_missing(field: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~field.rlike(_MISSING_PATTERN), field)


def infer_field_type(field: Column) -> Column:
    """Return the `FIELD_TYPES` index of the narrowest type that fits a field; null if missing."""
    return (
        when(parse_integer(field).isNotNull(), FIELD_TYPES.index("integer"))
        .when(null_if_missing(field).isNull(), None)
        .when(parse_number(field).isNotNull(), FIELD_TYPES.index("double"))
        .otherwise(FIELD_TYPES.index("string"))
    )


def cast_field(field: Column, data_type: str) -> Column:
    """Cast a field to `string`, `double` or an integer type; null if missing or not castable."""
    if data_type == "string":
        return null_if_missing(field)
    return (
        parse_number(field) if data_type == "double" else parse_whole(field, data_type)
    )
