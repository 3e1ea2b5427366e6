"""Small DataFrame helpers shared by all layers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Backtick-quote a column name to handle the dots and spaces found in CSV headers."""
    return "`" + name.replace("`", "``") + "`"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small in-memory data, such as model coefficients."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [[] for _ in struct]
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), names=struct.names), struct
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a small DataFrame as an Arrow table; raise ValueError if it exceeds `limit` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"Found more than {limit:,} {description}.")
    return table


def ensure_min_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan only if it has fewer partitions than there are cores.

    With `keys`, use the session's shuffle partitioning so that a join on those keys can reuse it.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(*keys) if keys else df.repartition(parallelism)
