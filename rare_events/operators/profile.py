"""Column profiling. Each profile runs as a single aggregation, regardless of the column count."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from rare_events.frames import quoted

# 2^15 registers give a standard error of about 0.6%.
_SKETCH_BITS = 15


def _aggregate_per_column(
    rows: DataFrame, build_aggs: Callable[[StructField], list[Column]]
) -> DataFrame:
    """Return one row of aggregates per input column, even if the input is empty."""
    profiles = [
        struct(lit(field.name).alias("column_name"), *build_aggs(field))
        for field in rows.schema
    ]
    return rows.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def count_missing_values(
    rows: DataFrame, unknown_code: int, parsers: dict[str, Callable[[Column], Column]]
) -> DataFrame:
    """Count nulls (including NaN), unknown codes and unparseable values per column."""

    def build_aggs(field: StructField) -> list[Column]:
        name = quoted(field.name)
        data_type = field.dataType
        null_condition = f"{name} IS NULL"
        if isinstance(data_type, (DoubleType, FloatType)):
            null_condition += f" OR isnan({name})"
        unknown_condition = "false"
        if isinstance(data_type, NumericType):
            unknown_condition = f"{name} = {unknown_code}"
        elif isinstance(data_type, StringType):
            unknown_condition = f"{name} = '{unknown_code}'"
        n_invalid = expr("0L AS n_invalid")
        if field.name in parsers:
            parsed = parsers[field.name](col(name).cast("string"))
            n_invalid = (count(name) - count(parsed)).alias("n_invalid")
        return [
            expr("count(*) AS n_rows"),
            expr(f"count_if({null_condition}) AS n_null"),
            expr(f"count_if({unknown_condition}) AS n_unknown"),
            n_invalid,
        ]

    return _aggregate_per_column(rows, build_aggs)


def approx_distinct_values(rows: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and HyperLogLog distinct count estimate."""

    def build_aggs(field: StructField) -> list[Column]:
        name = quoted(field.name)
        # Hash the values first, because the sketch rejects doubles and ignores empty strings.
        sketch = f"hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), {_SKETCH_BITS})"
        return [
            expr(f"count({name}) AS n_values"),
            expr(f"hll_sketch_estimate({sketch}) AS n_distinct"),
        ]

    return _aggregate_per_column(rows, build_aggs)


def approx_quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    numeric_cols: Sequence[str],
    percents: Sequence[int],
    accuracy: int = 5_000,
) -> DataFrame:
    """Compute approximate quantiles per group, `variable` and `quantile_percent`.

    Each result is an observed value with a rank error of at most n/accuracy.
    """
    probabilities = [percent / 100 for percent in percents]
    numeric_df = rows.select(
        *group_cols, *(col(name).cast("double") for name in numeric_cols)
    )
    return (
        numeric_df.unpivot(list(group_cols), list(numeric_cols), "variable", "value")
        .filter(col("value").isNotNull())
        .groupBy("variable", *group_cols)
        .agg(
            count("*").alias("n_values"),
            lit(list(percents)).alias("quantile_percent"),
            percentile_approx("value", probabilities, accuracy).alias("value"),
        )
        .select(
            "variable",
            *group_cols,
            "n_values",
            inline(arrays_zip("quantile_percent", "value")),
        )
        .select("variable", *group_cols, "quantile_percent", "n_values", "value")
    )
