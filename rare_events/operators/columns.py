"""Validate, drop and cast columns, and classify model variables as numeric or categorical."""

from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType, NumericType, StructField

from rare_events.frames import quoted
from rare_events.functions.parsing import finite_or_null, parse_number


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns that a job uses or must drop."""


class VariableRoles(NamedTuple):
    """The model's numeric and categorical variables, in encoding order."""

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()

    @property
    def variables(self) -> tuple[str, ...]:
        return self.numeric + self.categorical


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "input"
) -> None:
    """Raise `MissingColumnsError` listing all required columns that are missing from `df`."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingColumnsError(
            f"The {table_name} table lacks these columns: {', '.join(missing)}."
        )


def drop_columns(
    df: DataFrame, columns: Collection[str], table_name: str = "input"
) -> DataFrame:
    """Drop columns, failing if any are missing so a renamed outcome column cannot leak through."""
    require_columns(df, columns, table_name)
    return df.drop(*columns)


def _to_numeric(field: StructField) -> Column:
    value = col(quoted(field.name))
    if isinstance(field.dataType, NumericType):
        return finite_or_null(value.cast("double"))
    return parse_number(value.cast("string"))


def coerce_numeric(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Convert columns to numeric. Integer columns are unchanged; invalid values become null."""
    require_columns(df, columns)
    return df.withColumns(
        {
            field.name: _to_numeric(field)
            for field in df.schema
            if field.name in columns and not isinstance(field.dataType, IntegralType)
        }
    )


def feature_roles(
    df: DataFrame, numeric: Collection[str], exclude: Collection[str]
) -> VariableRoles:
    """Return `numeric` in the given order and all other columns as categorical, sorted by name.

    Columns in `exclude`, such as the key and label, are not treated as variables and need not exist.
    """
    categorical = (
        name for name in df.columns if name not in numeric and name not in exclude
    )
    return VariableRoles(tuple(numeric), tuple(sorted(categorical)))
