"""Deduplicate and upsert versioned records by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, struct

from rare_events.operators.ordering import top_k_per_group


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record per key by `version_cols`, treating null as the oldest version."""
    return top_k_per_group(
        df, keys, [desc(name) for name in version_cols], "_age", 1
    ).drop("_age")


def filter_newer_updates(
    updates_df: DataFrame, target_df: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return the updates that are newer than their target row or have no target row.

    Expects at most one update per key. The target row is attached as the `previous` struct.
    Stale and already applied updates are dropped, so update order and batching do not matter.
    """
    previous_df = target_df.join(updates_df.select(key), key, "left_semi").select(
        key,
        struct(*(name for name in target_df.columns if name != key)).alias("previous"),
    )
    previous_version = struct(
        *(col("previous")[name].alias(name) for name in version_cols)
    )
    return updates_df.join(previous_df, key, "left").filter(
        struct(*version_cols) > previous_version
    )


def null_safe_semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left_df` whose key occurs in `right_df`, treating nulls as equal."""
    return left_df.join(*_prepare_null_safe_join(right_df, keys), "left_semi")


def upsert_rows(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates_df` into `target_df`, replacing rows with matching keys and adding the rest."""
    return target_df.join(
        *_prepare_null_safe_join(updates_df, keys), "left_anti"
    ).unionByName(updates_df)


def _prepare_null_safe_join(
    right_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    aliased_keys_df = right_df.select(
        *(col(key).alias(f"_other_{key}") for key in keys)
    )
    return aliased_keys_df, [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys]
