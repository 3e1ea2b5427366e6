"""Streaming line-by-line ingestion of CSV deliveries, with a ledger of row counts per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from rare_events.frames import union_all, ensure_min_parallelism
from rare_events.operators import csv_lines
from rare_events.operators.csv_lines import FILE_KEYS, NO_HEADER
from rare_events.operators.joins import salted_join
from rare_events.plans.collisions import KEY
from rare_events.plans.deliveries import (
    filter_expected_files,
    load_lines,
    build_table_schemas,
)
from rare_events.sources.batch_tables import BatchTable, KeyedTable
from rare_events.sources.schemas import schema_of
from rare_events.sources.tables import stream_table
from rare_events.streaming.runner import Pace, run_stream
from rare_events.workspace import materialize, new_shared_path

_LEDGER_SCHEMA = (
    "folder string, file_name string, n_loaded long, n_rejected long, n_keyless long"
)


class LineStore:
    """Target tables for CSV lines that may arrive out of order, even before their header.

    Lines that arrive before their file's first line are buffered in `early_lines` and temporarily
    counted as rejected. The batch containing the first line loads or quarantines them and corrects
    the ledger, so the quarantine holds only permanently rejected lines.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.tables = {
            table: BatchTable(spark, f"{path}/{table}", schema)
            for table, schema in build_table_schemas().items()
        }
        self.ledger = KeyedTable(spark, f"{path}/ledger", _LEDGER_SCHEMA, FILE_KEYS)
        self._headers = BatchTable(spark, f"{path}/headers", csv_lines.HEADER_SCHEMA)
        self._early = BatchTable(spark, f"{path}/early_lines", schema_of("csv_line"))

    def load(self, lines_df: DataFrame, batch_id: int) -> None:
        """Load one batch of lines, plus any buffered lines whose header is in this batch."""
        lines_df = materialize(ensure_min_parallelism(lines_df), self.spark)
        new_headers_df = self._headers.write(
            csv_lines.parse_first_lines(lines_df), batch_id
        )
        headers_df = self._headers.read()
        data_df = csv_lines.data_lines(lines_df)
        early_df = self._early.write(
            salted_join(data_df, headers_df, FILE_KEYS, "line_no", "anti"), batch_id
        )
        matched_df = salted_join(data_df, headers_df, FILE_KEYS, "line_no", "semi")
        ready_df = matched_df.withColumn("waited", lit(False))
        if previous_batch_ids := self._early.batches(before=batch_id):
            buffered_df = self._early.read(previous_batch_ids).drop("batch")
            released_df = salted_join(
                buffered_df, new_headers_df, FILE_KEYS, "line_no", "semi"
            )
            ready_df = ready_df.unionByName(released_df.withColumn("waited", lit(True)))

        valid_headers_df = headers_df.filter(col("header").isNotNull())
        records_df = load_lines(
            ready_df,
            valid_headers_df,
            lambda table, df: self.tables[table].write(df, batch_id),
        )
        records_df = union_all(
            [records_df, early_df.withColumn("problem", lit(NO_HEADER))]
        )
        is_loaded = col("problem").isNull()
        deltas_df = records_df.groupBy(FILE_KEYS).agg(
            count_if(is_loaded).alias("n_loaded"),
            (count_if(~is_loaded) - count_if("waited")).alias("n_rejected"),
            count_if(is_loaded & col(KEY).isNull()).alias("n_keyless"),
        )
        # Record every file in the ledger, even if only its header has arrived.
        self.ledger.add(
            union_all([deltas_df, lines_df.select(FILE_KEYS).distinct()]).fillna(0),
            batch_id,
        )

    def waiting(self) -> DataFrame:
        """Return the buffered lines whose file's first line has not arrived yet."""
        return (
            self._early.read()
            .drop("batch")
            .join(self._headers.read(), FILE_KEYS, "left_anti")
        )


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Load incoming CSV lines exactly once into typed tables, and return the per-file ledger."""
    output_dir = output_dir or new_shared_path(spark, "stream_csv_ingest")
    store = LineStore(spark, output_dir)
    lines_df = stream_table(spark, data_dir, "csv_line", pace.files_per_batch)
    run_stream(filter_expected_files(lines_df), output_dir, store.load, pace)
    return store.ledger.read()


JOBS = (stream_csv_ingest,)
