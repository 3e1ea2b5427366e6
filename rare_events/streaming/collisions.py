"""Streaming collision rollups and daily counts that handle out-of-order rows and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rare_events.functions.parsing import parse_date
from rare_events.operators.rollup import max_of, roll_up
from rare_events.operators.upsert import get_latest_records, filter_newer_updates
from rare_events.plans import collisions
from rare_events.plans.collisions import KEY, TARGET, UPDATE_VERSION_COLUMNS, is_fatal
from rare_events.plans.corrections import with_initial_version, get_latest_updates
from rare_events.sources.batch_tables import BucketedTable, KeyedTable
from rare_events.sources.tables import LinkedTables, read_table, stream_table
from rare_events.streaming.runner import Pace, run_stream
from rare_events.workspace import materialize, new_shared_path


def stream_linked_rollups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain `collision_rollups` from the collision, casualty and vehicle streams.

    The streams feed one aggregation instead of stream-stream joins, so the state is a few sums per
    collision, regardless of the number of child rows or their arrival order.
    """
    output_dir = output_dir or new_shared_path(spark, "stream_linked_rollups")
    collision_df, casualty_df, vehicle_df = (
        stream_table(spark, data_dir, name, pace.files_per_batch)
        for name in LinkedTables._fields
    )
    rollups_df = roll_up(
        [KEY],
        (collision_df.withColumn(TARGET, is_fatal()), [max_of(TARGET, TARGET)]),
        (casualty_df, collisions.CASUALTY_ROLLUPS),
        (vehicle_df, collisions.VEHICLE_ROLLUPS),
    ).filter(col(TARGET).isNotNull())
    table = KeyedTable(
        spark, f"{output_dir}/collision_rollups", rollups_df.schema, [KEY]
    )
    run_stream(rollups_df, output_dir, table.upsert, pace)
    return table.read()


def _select_dated_labels(df: DataFrame) -> DataFrame:
    date = parse_date(col("date")).alias("collision_date")
    return df.select(KEY, *UPDATE_VERSION_COLUMNS, date, is_fatal().alias(TARGET))


def _aggregate_daily_counts(df: DataFrame, sign: int = 1) -> DataFrame:
    return df.groupBy("collision_date").agg(
        (sign * count("*")).alias("n_collisions"),
        (sign * F.sum(TARGET)).alias("n_fatal"),
        (sign * count("update_id")).alias("n_from_updates"),
    )


def stream_corrected_daily_fatality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain `daily_counts` of total and fatal collisions from a stream of corrections.

    Each update retracts the previous version from its date's counts and adds the new version, so
    only affected dates are rewritten. Original and corrected versions are stored in narrow tables
    bucketed by key, and each micro-batch reads only the buckets for its keys.
    """
    output_dir = output_dir or new_shared_path(spark, "stream_corrected_daily_fatality")
    initial_df = _select_dated_labels(
        with_initial_version(read_table(spark, data_dir, "collision"))
    )
    originals = BucketedTable(
        spark, f"{output_dir}/original_versions", initial_df.schema, [KEY]
    )
    corrections = KeyedTable(
        spark, f"{output_dir}/corrections", initial_df.schema, [KEY], bucketed=True
    )
    daily_schema = _aggregate_daily_counts(initial_df).schema
    daily_counts = KeyedTable(
        spark, f"{output_dir}/daily_counts", daily_schema, ["collision_date"]
    )
    if daily_counts.last_batch() is None:
        daily_counts.replace(
            _aggregate_daily_counts(originals.write(initial_df, 0)), -1
        )
    elif not originals.batches():
        raise FileNotFoundError(
            f"The folder '{output_dir}' has counts but no original_versions."
        )

    def apply_corrections(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = materialize(get_latest_updates(batch_df), spark)
        existing_df = originals.look_up(latest_df).unionByName(
            corrections.look_up(latest_df, batch_id)
        )
        current_df = get_latest_records(existing_df, [KEY], UPDATE_VERSION_COLUMNS)
        changes_df = materialize(
            filter_newer_updates(latest_df, current_df, KEY, UPDATE_VERSION_COLUMNS)
        )
        previous_df = changes_df.filter(col("previous").isNotNull()).select(
            "previous.*"
        )
        corrections.upsert(changes_df, batch_id)
        daily_counts.add(
            _aggregate_daily_counts(changes_df).unionByName(
                _aggregate_daily_counts(previous_df, -1)
            ),
            batch_id,
        )

    updates_df = stream_table(spark, data_dir, "collision_update", pace.files_per_batch)
    run_stream(_select_dated_labels(updates_df), output_dir, apply_corrections, pace)
    return daily_counts.read().filter(col("n_collisions") > 0)


JOBS = (stream_linked_rollups, stream_corrected_daily_fatality)
