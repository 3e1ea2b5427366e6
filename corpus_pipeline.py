"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Every stage
except the last preserves its input columns. All stages accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from rare_events.llm import arrays, jobs, line_dedup, mixing, packing, quality, simhash
from rare_events.session import build_session
from rare_events.sources.tables import read_table
from rare_events.workspace import new_shared_path, temporary_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or classifier, including null and empty texts."""
    arrays.limit_arrow_batch_size(spark)
    model = quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.assess(col("text"))["kept"])


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line blocks, update `n_chars`, and drop documents with no words left."""
    deduped_df = line_dedup.remove_duplicate_chunks(docs, drop_emptied=True)
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each group."""
    arrays.limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs, jobs.SIMILARITY)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights; copies keep their id."""
    return mixing.apply_mix_plan(docs, mixing.plan_mix(docs, jobs.SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents into pieces and assign each piece a position in a training sequence."""
    arrays.limit_arrow_batch_size(spark)
    pieces_df = packing.tokenise_into_pieces(
        docs, jobs.load_packing_vocabulary(), jobs.SEQUENCE_TOKENS
    )
    return packing.pack_pieces(pieces_df, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_near_copy),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final output.

    Each stage writes Parquet to a new directory named after the stage, under `output_dir` or the
    cluster's shared directory. The next stage reads its input from there.
    """
    base_path = output_dir or new_shared_path(spark, "corpus")
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{base_path}/{name}")
        docs = spark.read.parquet(f"{base_path}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder of the documents and labels tables")
    parser.add_argument("output_dir", help="folder for the result of every stage")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir)
