"""Read and write a corpus as compressed files of token ids, ordered by document id.

Each task tokenises one range of document ids and writes files in `plane_format`. Every attempt uses
new file names, and Spark commits the `manifest` table listing them last, so orphaned files from
failed tasks are never read. The directory must be on a file system that PyArrow can open from
every executor, such as HDFS, S3 or a shared mount.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from rare_events.llm import arrays
from rare_events.llm.plane_format import PlaneLayout, PlaneReader, PlaneWriter
from rare_events.llm.text import column, sanitise_utf8
from rare_events.llm.tokenization import Vocabulary, ids_to_binary, make_encoder_getter
from rare_events.sources import files
from rare_events.workspace import materialize

_IDS_PER_BATCH = 2**21


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    layout: PlaneLayout = PlaneLayout(),
    tokens_per_file: int = 2**26,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise full texts into a directory with no existing manifest, and return the new manifest.

    The manifest lists each `file` with its `first_doc_id`, `last_doc_id`, `n_documents`, `n_tokens`
    and `start` token offset in the corpus. Files roll over once they reach `tokens_per_file`
    tokens, and no document spans two files.

    A null or empty text yields just the end token. Null ids sort last, and duplicate rows are all
    written. Equal ids are ordered by a hash of the text, which spreads a skewed id over many tasks.
    Empty input produces an empty manifest. Other columns are not read, so their names cannot
    collide.
    """
    spark = docs.sparkSession
    if layout.plane_bits not in (1, 8) or layout.chunk_ids < 1:
        raise ValueError("Planes have 1 or 8 bits, and a chunk at least one id.")
    if files.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"The folder '{path}' already holds token files.")
    uri = files.to_pyarrow_uri(spark, path)
    get_encoder = make_encoder_getter(spark, vocabulary)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, directory = FileSystem.from_uri(uri)
        fs.create_dir(directory)
        encoded = get_encoder().batches(batches)
        for file_index, first_batch in enumerate(encoded):
            file_name = f"{TaskContext.get().partitionId():08}-{file_index:05}-{uuid.uuid4().hex}.planes"
            with fs.open_output_stream(f"{directory}/{file_name}") as sink:
                documents = _write_documents(
                    PlaneWriter(sink, layout),
                    chain([first_batch], encoded),
                    tokens_per_file,
                )
            yield _build_manifest_row(file_name, documents)

    texts = docs.select(
        column(id_col).alias("doc_id"), sanitise_utf8(column(text_col)).alias("text")
    )
    sort_keys = (col("doc_id").asc_nulls_last(), xxhash64("text"))
    id_type = texts.dtypes[0][1]
    id_range_fields = f"first_doc_id {id_type}, last_doc_id {id_type}"
    schema = f"file string, {id_range_fields}, n_documents long, n_tokens long"
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys, "text"
    )
    manifest = materialize(sorted_texts.mapInArrow(write_partition, schema))
    start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    manifest.withColumn("start", start).write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, corpus offset `start`, `n_tokens` and binary `ids`."""
    manifest = spark.read.parquet(f"{path}/manifest")
    uri = files.to_pyarrow_uri(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, directory = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{directory}/{entry['file']}") as source:
                yield from _documents(PlaneReader(source), entry["start"])

    id_type = manifest.schema["first_doc_id"].dataType.simpleString()
    file_entries = manifest.select("file", "start").repartition(
        max(manifest.count(), 1)
    )
    return file_entries.mapInArrow(
        read_partition, f"doc_id {id_type}, start long, n_tokens long, ids binary"
    )


def _write_documents(
    writer: PlaneWriter, encoded: Iterator[tuple], remaining_tokens: int
) -> pa.Table:
    for batch, token_ids, lengths in encoded:
        # Copy the id column so that the text batch it shares memory with can be freed.
        writer.append(pa.concat_arrays([batch["doc_id"]]), token_ids, lengths)
        remaining_tokens -= len(token_ids)
        if remaining_tokens <= 0:
            break
    return writer.finish()


def _build_manifest_row(file_name: str, documents: pa.Table) -> pa.RecordBatch:
    doc_ids = documents["doc_id"].combine_chunks()
    return pa.record_batch(
        {
            "file": [file_name],
            "first_doc_id": doc_ids[:1],
            "last_doc_id": doc_ids[-1:],
            "n_documents": [len(doc_ids)],
            "n_tokens": [documents["n_tokens"].to_numpy().sum()],
        }
    )


def _documents(reader: PlaneReader, file_start: int) -> Iterator[pa.RecordBatch]:
    lengths = reader.documents["n_tokens"].to_numpy()
    starts = np.cumsum(lengths) - lengths
    for batch_slice in arrays.slices_by_size(lengths, _IDS_PER_BATCH):
        token_ids = reader.ids(
            int(starts[batch_slice.start]), int(lengths[batch_slice].sum())
        )
        yield pa.record_batch(
            {
                "doc_id": reader.documents["doc_id"][batch_slice].combine_chunks(),
                "start": file_start + starts[batch_slice],
                "n_tokens": lengths[batch_slice],
                "ids": ids_to_binary(token_ids, lengths[batch_slice]),
            }
        )
