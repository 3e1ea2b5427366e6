"""Running totals, ranks and medians within groups of any size.

A window partitioned by the group would sort each group in one task. These operators instead
range-partition rows by group and sort order, so a large group is distributed across many tasks
and only the per-range subtotals need to be combined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, spark_partition_id, struct, zeroifnull

from rare_events.workspace import checkpoint

SortOrder = Sequence[Column | str]


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive `running_<col>` and a per-group `total_<col>` for each of `sum_cols`.

    Rows that tie on `order_by` stay in one range partition, so aggregate ties beforehand.
    """
    # Checkpoint to fix the sampled range boundaries, so subtotals and rows use the same partitions.
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_key = struct(*group_cols, "_range").alias("_piece")
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_range")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            range_key,
            *(
                zeroifnull(F.sum(name).over(preceding_window)).alias(f"running_{name}")
                for name in sum_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in sum_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(running_window)
        for name in sum_cols
    }
    # Every row has an offset; the left join only stops the planner from broadcasting the left side.
    joined_df = partitioned_df.select("*", range_key).join(offsets_df, "_piece", "left")
    return joined_df.withColumns(running_totals).drop("_piece", "_range")


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    numbered_df = with_running_totals(
        df.withColumn("row", lit(1)), group_cols, order_by, ["row"]
    )
    return numbered_df.select(
        *df.columns, col("running_row").cast("int").alias(output_col)
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, rank_col: str, k: int
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1.

    For `k` up to 1,000, Spark also applies the limit map-side, so a large group shuffles only
    `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's median, ignoring nulls. An even count averages the middle two values."""
    counts_df = (
        df.filter(col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    running_count = col("running_count")
    midpoint = col("total_count") / 2
    middle_df = with_running_totals(
        counts_df, group_cols, [value_col], ["count"]
    ).filter((running_count >= midpoint) & (running_count - col("count") <= midpoint))
    return middle_df.groupBy(*group_cols).agg(avg(value_col).alias(output_col))
