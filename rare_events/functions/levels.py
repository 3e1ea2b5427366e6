"""Formatting of category levels and naming of the features encoded from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    call_function,
    coalesce,
    concat,
    concat_ws,
    isnan,
    left,
    length,
    lit,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, DoubleType

MISSING_LEVEL = "missing"

# Enough optional decimal places to represent the smallest double.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 330


def format_category(value: Column, data_type: DataType) -> Column:
    """Format a value as a string. Doubles use their shortest decimal form, with no exponent."""
    text = value.cast("string")
    if not isinstance(data_type, DoubleType):
        return text
    is_plain_decimal = (value == 0) | F.abs(value).between(1e-3, 1e6)
    return when(is_plain_decimal, text).when(
        ~isnan(value), call_function("format_number", value, lit(_PLAIN_DECIMAL_FORMAT))
    )


def format_level(value: Column, data_type: DataType) -> Column:
    """Apply `format_category`, mapping missing values to `MISSING_LEVEL`."""
    return coalesce(format_category(value, data_type), lit(MISSING_LEVEL))


def feature_name(variable: Column | str, level: Column | str) -> Column:
    """Return `<variable>_<level>`, or just the variable name if the level is null."""
    return concat_ws("_", variable, level)


def parent_feature(feature: Column, numeric: Column, categorical: Column) -> Column:
    """Map an encoded feature name to its source variable, given two arrays of variable names.

    A numeric variable maps to itself. Any other feature maps to the longest categorical name for
    which it starts with `<name>_`, falling back to the feature name if none matches.
    """
    # Fast path: most levels contain no underscore, so one lookup finds the longest possible name.
    suffix = substring_index(feature, "_", -1)
    stem = left(feature, length(feature) - length(suffix) - 1)
    prefixes = F.filter(
        categorical, lambda name: feature.startswith(concat(name, lit("_")))
    )
    # Among prefixes of the same string, the lexicographic maximum is the longest.
    longest_prefix = coalesce(array_max(prefixes), feature)
    return (
        when(array_contains(numeric, feature), feature)
        .when(feature.contains("_") & array_contains(categorical, stem), stem)
        .otherwise(longest_prefix)
    )
