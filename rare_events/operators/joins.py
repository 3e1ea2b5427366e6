"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, pmod

from rare_events.workspace import materialize


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_col: str,
    how: str = "inner",
    n_salts: int = 8,
) -> DataFrame:
    """Inner or left join to a lookup with one row per key, salting by the hash of `salt_col`.

    After an unsalted join, grouping by the same keys would reuse the join's partitioning, so
    adaptive query execution (AQE) would leave a hot key in one task. After a salted join, AQE is
    free to split skewed partitions further.
    """
    salted_df = df.withColumn("_salt", pmod(F.hash(salt_col), n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(expr(f"sequence(0, {n_salts - 1})"))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def prefilter_by_keys(df: DataFrame, records_df: DataFrame, join_key: str) -> DataFrame:
    """Filter a large table to the keys in the materialized `records_df` before joining the two.

    If `records_df` is small, Spark filters the table without shuffling it. The result is
    materialized, which also lets Spark split skewed keys in the subsequent join.
    """
    return materialize(
        df.join(records_df.select(join_key).distinct(), join_key, "left_semi")
    )
