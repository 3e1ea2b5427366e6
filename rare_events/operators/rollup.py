"""Aggregate child tables to one row per parent key."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from rare_events.frames import union_all
from rare_events.functions.numeric import binary_label


class Measure(NamedTuple):
    """A named aggregate of a column, or of an indicator that the column equals a given code."""

    name: str
    aggregate: Callable[[str], Column]
    column: str
    equals: object = None

    def value(self) -> Column:
        value = col(self.column)
        return value if self.equals is None else binary_label(value, self.equals)


def count_where(name: str, column: str, code: object) -> Measure:
    """Define a measure that counts the rows where `column` equals `code`."""
    return Measure(name, F.sum, column, code)


def share_where(name: str, column: str, code: object) -> Measure:
    """Define a measure for the fraction of rows matching `code`; nulls count in the denominator."""
    return Measure(name, avg, column, code)


def mean_of(name: str, column: str) -> Measure:
    """Define a measure for the mean of the non-null values."""
    return Measure(name, avg, column)


def max_of(name: str, column: str) -> Measure:
    """Define a measure for the maximum non-null value."""
    return Measure(name, F.max, column)


def roll_up(
    keys: Sequence[str], *children: tuple[DataFrame, Sequence[Measure]]
) -> DataFrame:
    """Aggregate the measures of all batch or streaming child tables to one row per non-null key.

    The child tables are unioned and aggregated in one shuffle. Every measure combines map-side,
    so even a heavily skewed key shuffles only one row per task. A child's measures, including
    counts, are null for keys that have no rows in that child.
    """
    unioned_df = union_all(
        child_df.select(
            *keys, *(measure.value().alias(measure.name) for measure in measures)
        )
        for child_df, measures in children
    )
    for key in keys:
        unioned_df = unioned_df.filter(col(key).isNotNull())
    return unioned_df.groupBy(*keys).agg(
        *(
            measure.aggregate(measure.name).alias(measure.name)
            for _, measures in children
            for measure in measures
        )
    )


def attach_rollups(
    parent_df: DataFrame, rollups_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join roll-ups to their parents, keeping each parent row once and dropping orphans.

    The roll-up table grows with the parent table, so the join has no broadcast hint.
    """
    return parent_df.join(rollups_df, list(join_keys), "left")
