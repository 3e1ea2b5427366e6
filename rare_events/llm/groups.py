"""Salted joins and aggregations for skewed keys.

Rows are salted, and each key's value is replicated only to the salts present in its rows. A rare
key therefore costs one row, while a hot key is spread across the shuffle partitions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, pmod, shiftrightunsigned, xxhash64


def _get_salt_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _add_salt(df: DataFrame, salt_by: Column | str) -> DataFrame:
    return df.withColumn(
        "_salt", pmod(xxhash64(salt_by), _get_salt_count(df)).cast("int")
    )


def look_up(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    """Left-join a lookup table with one row per key. `df` is read twice, so materialize it."""
    salted_df = _add_salt(df, salt_by)
    salted_lookup_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "_salt"], "left").drop("_salt")


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: Column | str,
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add each `name=(agg_func, value)` as a column aggregated per non-null key.

    `agg_func` must be sum, min or max. `df` is read twice, so materialize it.
    """
    salted_df = _add_salt(df, salt_by)
    key_window = Window.partitionBy(key)
    partial_agg_df = salted_df.groupBy(key, "_salt").agg(
        *(
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        )
    )
    final_agg_df = partial_agg_df.withColumns(
        {
            name: agg_func(name).over(key_window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return salted_df.join(final_agg_df, [key, "_salt"], "left").drop("_salt")


def with_offsets(
    df: DataFrame, key: str, sort_key: Column, tiebreaker: Column, amount: Column
) -> DataFrame:
    """Add `offset`, the sum of `amount` over the preceding rows with the same non-null key.

    Rows are ordered by `sort_key`, which should be spread over [0, 1), then by `tiebreaker`. Ranges
    of `sort_key` serve as salts, so rows are shuffled once and salting does not affect the result.
    """
    salted_df = df.withColumn("_salt", floor(sort_key * _get_salt_count(df)))
    key_window = Window.partitionBy(key).orderBy("_salt")
    subtotals_df = salted_df.groupBy(key, "_salt").agg(F.sum(amount).alias("offset"))
    offsets_df = subtotals_df.withColumn(
        "offset", F.sum("offset").over(key_window) - col("offset")
    )
    salt_window = Window.partitionBy(key, "_salt").orderBy(sort_key, tiebreaker)
    local_offset = (
        F.sum(amount).over(salt_window.rowsBetween(Window.unboundedPreceding, 0))
        - amount
    )
    joined_df = salted_df.join(offsets_df, [key, "_salt"], "left")
    return joined_df.withColumn("offset", col("offset") + local_offset).drop("_salt")


def uniform_draw(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 16) + 0.5) / 2**48
