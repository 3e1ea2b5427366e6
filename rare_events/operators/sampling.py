"""Exact stratified splits and folds, balanced class weights and variable permutation.

Each class is randomly ordered by a seeded hash of the key and divided into splits of exact
sizes. Only the split boundaries are computed, and rows are assigned by comparing against them.
This avoids shuffling or sorting the full dataset, even when one class holds nearly all rows.

Rows with the same class and key stay in the same split, so sizes are exact when keys are unique.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    first,
    floor,
    lead,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from rare_events.frames import collect_bounded, create_local_dataframe, quoted
from rare_events.functions.numeric import seeded_uniform

MAX_CLASSES = 100


def class_sizes(df: DataFrame, label_col: str) -> dict[int, int]:
    """Return the row count of each observed class, in ascending label order."""
    counts = collect_bounded(
        df.groupBy(label_col).count(), MAX_CLASSES, "classes"
    ).to_pydict()
    if None in counts[label_col]:
        raise ValueError(f"The label {label_col} must not be null.")
    return dict(sorted(zip(counts[label_col], counts["count"])))


def allocate_test_counts(sizes: dict[int, int], fraction: float) -> dict[int, int]:
    """Allocate ceil(fraction * n) rows to classes by largest remainder; ties favour low labels."""
    total = sum(sizes.values())
    test_size = math.ceil(Fraction(str(fraction)) * total)
    test_counts = {label: test_size * size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(test_size * sizes[label] % total), label)
    )
    for label in by_remainder[: test_size - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts


def compute_fold_sizes(sizes: dict[int, int], num_folds: int) -> dict[int, list[int]]:
    """Return per-class fold sizes for a round-robin assignment that continues across classes."""
    offsets = accumulate(sizes.values(), initial=0)
    return {
        label: [
            len(range((fold - offset) % num_folds, size, num_folds))
            for fold in range(num_folds)
        ]
        for (label, size), offset in zip(sizes.items(), offsets)
    }


def stratified_train_test_split(
    df: DataFrame, key: str, label_col: str, test_fraction: float, seed: int
) -> DataFrame:
    """Add a `split` column, 'train' or 'test', preserving the class proportions in both."""
    if not 0 < test_fraction < 1:
        raise ValueError("The test share must lie between 0 and 1.")
    sizes = class_sizes(df, label_col)
    test_counts = allocate_test_counts(sizes, test_fraction)
    split_sizes = {
        label: [test_counts[label], size - test_counts[label]]
        for label, size in sizes.items()
    }
    split_index = _assign_stratified_split(
        df, key, label_col, split_sizes, seeded_uniform(seed, "split", key)
    )
    return df.withColumn("split", when(split_index == 0, "test").otherwise("train"))


def stratified_folds(
    df: DataFrame, key: str, label_col: str, num_folds: int, seed: int
) -> DataFrame:
    """Add a zero-based `fold` column. Fold sizes within a class differ by at most one."""
    fold_sizes = compute_fold_sizes(class_sizes(df, label_col), num_folds)
    fold_index = _assign_stratified_split(
        df, key, label_col, fold_sizes, seeded_uniform(seed, "folds", key)
    )
    return df.withColumn("fold", fold_index)


def balanced_class_weight(class_size: int, all_sizes: list[int]) -> float:
    """Return the row weight that gives each class the same total, with all weights summing to n."""
    return sum(all_sizes) / (len(all_sizes) * class_size)


def balanced_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Add a `weight` column with each row's balanced class weight."""
    sizes = class_sizes(df, label_col)
    weight = lit(None).cast("double")
    for label, size in sizes.items():
        class_weight = balanced_class_weight(size, list(sizes.values()))
        weight = when(col(label_col) == label, class_weight).otherwise(weight)
    return df.withColumn("weight", weight)


def permute_variables(
    df: DataFrame, key: str, variables: Sequence[str], num_repeats: int, seed: int
) -> DataFrame:
    """Return one copy of the rows per `repeat` and `variable`, with only that variable permuted.

    Rows are hashed into groups of about sqrt(n), and values are shifted cyclically by one in each
    group's random order. This gives a true permutation while each task sorts only its own groups.
    """
    num_groups = max(1, math.isqrt(df.count()))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = (
        df.withColumn("repeat", explode(lit(list(range(num_repeats)))))
        .withColumn("_draw", seeded_uniform(seed, "shuffle", "repeat", key))
        .withColumn("_group", floor(col("_draw") * num_groups))
        # Fix the partition count so AQE does not coalesce partitions before the explode below.
        .repartition(
            max(parallelism, num_repeats * df.rdd.getNumPartitions()),
            "repeat",
            "_group",
        )
    )
    group_window = Window.partitionBy("repeat", "_group").orderBy("_draw", key)
    values = struct(*map(quoted, variables))
    next_values = coalesce(
        lead(values).over(group_window), first(values).over(group_window)
    )
    shifted_values = col("_donor")
    position = col("_position")
    permuted_columns = {
        name: when(position == index, shifted_values[name]).otherwise(col(quoted(name)))
        for index, name in enumerate(variables)
    }
    return (
        partitioned_df.withColumn("_donor", next_values)
        .select("*", posexplode(lit(list(variables))).alias("_position", "variable"))
        .withColumns(permuted_columns)
        .drop("_draw", "_group", "_donor", "_position")
    )


def _assign_stratified_split(
    df: DataFrame,
    key: str,
    label_col: str,
    split_sizes: dict[int, list[int]],
    random_value: Column,
) -> Column:
    """Return each row's split index, ordering each class by `random_value` to fill `split_sizes`."""
    sort_key = struct(random_value.alias("draw"), xxhash64(key).alias("tie"))
    boundary_ranks = [
        (label, split_index, start)
        for label, sizes in split_sizes.items()
        for split_index, start in enumerate(accumulate(sizes[:-1]), start=1)
    ]
    total_rows = sum(map(sum, split_sizes.values()))
    sort_keys_df = df.select(col(label_col).alias("label"), sort_key.alias("place"))
    split_index = lit(0)
    for boundary in sorted(
        _select_rows_at_ranks(sort_keys_df, boundary_ranks, total_rows),
        key=lambda row: row.piece,
    ):
        lower_bound = struct(
            lit(boundary.place.draw).alias("draw"),
            lit(boundary.place.tie).cast("long").alias("tie"),
        )
        split_index = when(
            (col(label_col) == boundary.label) & (sort_key >= lower_bound),
            boundary.piece,
        ).otherwise(split_index)
    return split_index


def _select_rows_at_ranks(
    df: DataFrame, target_ranks: list[tuple[int, int, int]], total_rows: int
) -> list:
    """Select the row at each (label, split index, zero-based rank) without sorting whole classes.

    The random values are counted in sqrt(n) equal-width buckets, and only buckets containing a
    target rank are sorted. No task sorts more than about sqrt(n) rows, and one row is collected
    per rank.
    """
    df = df.withColumn("bucket", floor(col("place.draw") * math.isqrt(total_rows)))
    ranks_df = create_local_dataframe(
        df.sparkSession, target_ranks, "label long, piece int, rank long"
    )
    count = col("count")
    contains_rank = col("rank").between(col("before"), col("before") + count - 1)

    bucket_window = Window.partitionBy("label").orderBy("bucket")
    target_buckets_df = (
        df.groupBy("label", "bucket")
        .count()
        .withColumn("before", F.sum(count).over(bucket_window) - count)
        .join(broadcast(ranks_df), "label")
        .filter(contains_rank)
        .select("label", "bucket", "piece", (col("rank") - col("before")).alias("rank"))
    )
    sort_key_window = Window.partitionBy("label", "piece").orderBy("place")
    return (
        df.join(broadcast(target_buckets_df), ["label", "bucket"])
        .groupBy("label", "piece", "rank", "place")
        .count()
        .withColumn("before", F.sum(count).over(sort_key_window) - count)
        .filter(contains_rank)
        .collect()
    )
