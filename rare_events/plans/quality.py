"""Data quality checks for issues in the linked inputs that would otherwise go undetected."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from rare_events.frames import union_all
from rare_events.functions.parsing import hour_of_day, parse_date, parse_number
from rare_events.operators import profile, screening
from rare_events.plans import collisions
from rare_events.plans.collisions import KEY, NUMERIC_COLUMNS, TARGET, UNKNOWN_CODE
from rare_events.plans.preparation import build_linked_model_table
from rare_events.sources.tables import LinkedTables, read_linked_tables

QUANTILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)
_PARSERS = {
    "longitude": parse_number,
    "latitude": parse_number,
    "date": parse_date,
    "time": hour_of_day,
}


def _profile_tables(
    tables: LinkedTables, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        profile_fn(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables._asdict().items()
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, unknown codes and unparseable strings in every input column."""
    tables = read_linked_tables(spark, data_dir)
    return _profile_tables(
        tables, lambda df: profile.count_missing_values(df, UNKNOWN_CODE, _PARSERS)
    )


def approx_distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each input column's cardinality to identify those unsuited to one-hot encoding."""
    return _profile_tables(
        read_linked_tables(spark, data_dir), profile.approx_distinct_values
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the numeric variables' quantiles per class to detect skew and outliers."""
    df = build_linked_model_table(read_linked_tables(spark, data_dir))
    return profile.approx_quantiles(df, [TARGET], NUMERIC_COLUMNS, QUANTILE_PERCENTS)


def outcome_leak_screen(
    spark: SparkSession,
    data_dir: str,
    first_held_out_year: int = collisions.FIRST_HELD_OUT_YEAR,
) -> DataFrame:
    """Screen for target leakage using each raw column's univariate AUC for a fatal outcome."""
    tables = read_linked_tables(spark, data_dir)
    evaluation_exprs = {
        "_actual": collisions.is_fatal(),
        "_held_out": collisions.is_held_out(first_held_out_year),
    }
    labelled_df = tables.collision.withColumns(evaluation_exprs)

    def compute_column_aucs(df: DataFrame) -> DataFrame:
        input_df = (
            labelled_df
            if df is tables.collision
            else df.join(labelled_df[KEY, *evaluation_exprs], KEY)
        )
        candidate_cols = [name for name in df.columns if name != KEY]
        return screening.single_column_auc(
            input_df, candidate_cols, *map(col, evaluation_exprs)
        )

    return _profile_tables(tables, compute_column_aucs)


def link_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned child rows, collisions missing child rows and mismatched reported counts.

    All three tables are counted in one aggregation, so hot keys are partially aggregated before
    the only shuffle and all null keys are reported as a single orphan.
    """
    collision, casualty, vehicle = read_linked_tables(spark, data_dir)
    reported_cols = ("number_of_vehicles", "number_of_casualties")
    row_marker = lit(1)
    counts_df = (
        union_all(
            [
                collision.select(KEY, row_marker.alias("collision"), *reported_cols),
                vehicle.select(KEY, row_marker.alias("vehicle")),
                casualty.select(KEY, row_marker.alias("casualty")),
            ]
        )
        .groupBy(KEY)
        .agg(
            *(
                count(table_name).alias(f"{table_name}_rows")
                for table_name in LinkedTables._fields
            ),
            *(F.max(name).alias(name) for name in reported_cols),
        )
    )
    n_vehicles = col("vehicle_rows")
    n_casualties = col("casualty_rows")
    count_mismatch = (n_vehicles != col(reported_cols[0])) | (
        n_casualties != col(reported_cols[1])
    )
    finding = (
        when(col("collision_rows") == 0, "orphan")
        .when((n_vehicles == 0) | (n_casualties == 0), "childless")
        .when(count_mismatch, "count_mismatch")
    )
    findings = counts_df.select(
        KEY, finding.alias("finding"), n_vehicles, n_casualties, *reported_cols
    )
    return findings.filter(col("finding").isNotNull())


JOBS = (
    missing_value_profile,
    approx_distinct_levels,
    approx_numeric_quantiles,
    outcome_leak_screen,
    link_integrity_audit,
)
