"""Apply corrected and late-arriving collision records to stored tables.

Each stored row tracks its update version and is replaced only by a newer one, so updates are
idempotent and can be applied in any order or batching. Rerun a job with the same `output_dir`
to apply further updates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from rare_events.operators.upsert import (
    get_latest_records,
    filter_newer_updates,
    upsert_rows,
)
from rare_events.plans.collisions import KEY, UPDATE_VERSION_COLUMNS
from rare_events.plans.preparation import (
    build_linked_model_table,
    build_model_table_from_updates,
)
from rare_events.sources.batch_tables import KeyedTable
from rare_events.sources.tables import LinkedTables, read_linked_tables, read_table
from rare_events.workspace import materialize, new_shared_path

_MERGE_SUMMARY_COLUMNS = (
    "collision_severity",
    "date",
    "time",
    "speed_limit",
    "light_conditions",
    "weather_conditions",
    "number_of_casualties",
)


def with_initial_version(df: DataFrame) -> DataFrame:
    """Add null version columns so the rows compare as older than any update."""
    return df.withColumns(
        {
            "received_at": lit(None).cast("timestamp"),
            "update_id": lit(None).cast("long"),
        }
    )


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest update for each collision, ignoring updates with a null key."""
    return get_latest_records(
        updates_df.filter(col(KEY).isNotNull()), [KEY], UPDATE_VERSION_COLUMNS
    )


def read_corrected_tables(spark: SparkSession, data_dir: str) -> LinkedTables:
    """Read the linked tables with each collision's latest version, including late arrivals."""
    tables = read_linked_tables(spark, data_dir)
    latest_df = get_latest_updates(read_table(spark, data_dir, "collision_update"))
    latest_df = materialize(latest_df.drop(*UPDATE_VERSION_COLUMNS))
    return tables._replace(
        collision=materialize(upsert_rows(tables.collision, latest_df, [KEY]))
    )


def _get_unapplied_updates(
    updates_df: DataFrame, target_df: DataFrame, *extra_cols: str
) -> DataFrame:
    versions_df = target_df.select(KEY, *UPDATE_VERSION_COLUMNS, *extra_cols)
    latest_df = materialize(get_latest_updates(updates_df))
    return materialize(
        filter_newer_updates(latest_df, versions_df, KEY, UPDATE_VERSION_COLUMNS)
    )


def collision_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert updates into the stored `collision` table, routing null keys to `keyless_updates`.

    Returns each collision's `change_type` with its main columns.
    """
    output_dir = output_dir or new_shared_path(spark, "collision_upsert")
    updates_df = read_table(spark, data_dir, "collision_update")
    initial_df = with_initial_version(read_table(spark, data_dir, "collision"))
    initial_df = initial_df.withColumn("change_type", lit("kept"))

    keyless_table = KeyedTable(
        spark, f"{output_dir}/keyless_updates", updates_df.schema, ["update_id"]
    )
    new_keyless_df = (
        updates_df.filter(col(KEY).isNull())
        .distinct()
        .join(keyless_table.read(), "update_id", "anti")
    )
    if keyless_table.last_batch() is None or not new_keyless_df.isEmpty():
        keyless_table.upsert(new_keyless_df, keyless_table.next_batch())

    table = KeyedTable(spark, f"{output_dir}/collision", initial_df.schema, [KEY])
    last_batch_id = table.last_batch()
    target_df = initial_df if last_batch_id is None else table.read()
    in_initial_load = col("previous.change_type") != "inserted"
    changes_df = (
        _get_unapplied_updates(updates_df, target_df, "change_type")
        .withColumn(
            "change_type", when(in_initial_load, "updated").otherwise("inserted")
        )
        .drop("previous")
    )
    if last_batch_id is None or not changes_df.isEmpty():
        table.replace(upsert_rows(target_df, changes_df, [KEY]), table.next_batch())
    return table.read().select(KEY, "change_type", "update_id", *_MERGE_SUMMARY_COLUMNS)


def model_table_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored `model_table`, rebuilding and writing only changed rows.

    The first run writes an initial snapshot before applying any updates.
    """
    output_dir = output_dir or new_shared_path(spark, "model_table_refresh")
    tables = read_linked_tables(spark, data_dir)
    initial_df = with_initial_version(build_linked_model_table(tables))
    table = KeyedTable(spark, f"{output_dir}/model_table", initial_df.schema, [KEY])
    if table.last_batch() is None:
        table.replace(initial_df, 0)

    updates_df = read_table(spark, data_dir, "collision_update")
    changes_df = _get_unapplied_updates(updates_df, table.read()).drop("previous")
    if not changes_df.isEmpty():
        rebuilt_df, _ = build_model_table_from_updates(
            changes_df, tables.casualty, tables.vehicle
        )
        table.upsert(rebuilt_df, table.next_batch())
    return table.read().drop("received_at")


JOBS = (collision_upsert, model_table_refresh)
