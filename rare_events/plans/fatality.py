"""Unadjusted fatality rates for comparison with model results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, when, zeroifnull

from rare_events.functions.levels import MISSING_LEVEL, format_level
from rare_events.operators.columns import VariableRoles
from rare_events.operators.preprocess import unpivot_variables
from rare_events.operators.rollup import attach_rollups
from rare_events.operators.sampling import class_sizes
from rare_events.plans.collisions import KEY, TARGET, UNKNOWN_CODE, is_fatal
from rare_events.plans.preparation import (
    casualty_rollup,
    build_linked_model_table,
    read_model_table,
)
from rare_events.sources.tables import read_linked_tables, read_table

_DRIVER_ATTRIBUTES = ["age_band_of_driver", "sex_of_driver", "driver_imd_decile"]


def _build_fatality_aggregates() -> list[Column]:
    """Build the count and fatality rate aggregates, assuming one row per collision."""
    return [
        count("*").alias("n_collisions"),
        F.sum(TARGET).alias("n_fatal"),
        avg(TARGET).alias("fatal_rate"),
    ]


def fatality_by_time_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fatality rate, mean vehicle age and pedestrian count by time band and weekend flag."""
    return (
        build_linked_model_table(read_linked_tables(spark, data_dir))
        .groupBy("time_band", "is_weekend")
        .agg(
            *_build_fatality_aggregates(),
            avg("mean_vehicle_age").alias("mean_vehicle_age"),
            zeroifnull(F.sum("n_pedestrians")).alias("n_pedestrians"),
        )
    )


def fatality_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category level's fatality rate and its odds ratio against the other levels."""
    model_df, roles = read_model_table(spark, data_dir)
    # Only the label is needed here, so Spark prunes the child table joins from this count.
    class_counts = class_sizes(model_df, TARGET)
    n_fatal = col("n_fatal").cast("double")
    n_non_fatal = col("n_collisions") - n_fatal
    odds_ratio = try_divide(
        n_fatal * (class_counts.get(0, 0) - n_non_fatal),
        n_non_fatal * (class_counts.get(1, 0) - n_fatal),
    )
    return (
        unpivot_variables(
            model_df, VariableRoles(categorical=roles.categorical), [TARGET]
        )
        .groupBy("variable", "level")
        .agg(*_build_fatality_aggregates())
        .withColumn("odds_ratio", odds_ratio)
    )


def fatality_by_light_speed_pedestrian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fatality rate cube over lighting, speed limit and pedestrian involvement.

    Subtotals are labelled 'all'.
    """
    collision_df = read_table(spark, data_dir, "collision")
    n_pedestrians = col("n_pedestrians")
    pedestrian_involved = (
        when(n_pedestrians > 0, "yes")
        .when(n_pedestrians == 0, "no")
        .otherwise(MISSING_LEVEL)
    )
    light, speed = (
        format_level(col(name), collision_df.schema[name].dataType)
        for name in ("light_conditions", "speed_limit")
    )
    dimensions = ("light", "speed", "pedestrian")
    # Pre-aggregate before the cube, which expands each input row into eight.
    return (
        attach_rollups(collision_df, casualty_rollup(spark, data_dir), [KEY])
        .groupBy(
            light.alias("light"),
            speed.alias("speed"),
            pedestrian_involved.alias("pedestrian"),
        )
        .agg(count("*").alias("n_collisions"), F.sum(is_fatal()).alias("n_fatal"))
        .cube(*dimensions)
        .agg(
            F.sum("n_collisions").alias("n_collisions"),
            F.sum("n_fatal").alias("n_fatal"),
        )
        .fillna("all", dimensions)
        .withColumn("fatal_rate", col("n_fatal") / col("n_collisions"))
    )


def fatality_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fatality rates by driver age band, sex and deprivation decile.

    Each collision counts once per group, so collisions with many vehicles cannot inflate a rate.
    """
    labels_df = read_table(spark, data_dir, "collision").select(
        KEY, is_fatal().alias(TARGET)
    )
    return (
        read_table(spark, data_dir, "vehicle")
        .fillna(UNKNOWN_CODE, _DRIVER_ATTRIBUTES)
        .groupBy(KEY, *_DRIVER_ATTRIBUTES)
        .count()
        .join(labels_df, KEY)
        .groupBy(_DRIVER_ATTRIBUTES)
        .agg(F.sum("count").alias("n_vehicles"), *_build_fatality_aggregates())
    )


JOBS = (
    fatality_by_time_band,
    fatality_by_level,
    fatality_by_light_speed_pedestrian,
    fatality_by_driver,
)
