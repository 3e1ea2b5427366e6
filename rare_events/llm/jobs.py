"""Jobs that run each corpus operator on a full table in a data directory with default settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    nullif,
    size,
    transform,
)

from rare_events.frames import ensure_min_parallelism
from rare_events.llm import (
    arrays,
    exact_dedup,
    language,
    license_scan,
    line_dedup,
    mixing,
    packing,
    quality,
    simhash,
    token_files,
)
from rare_events.llm.tokenization import Vocabulary
from rare_events.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from rare_events.sources.tables import read_table
from rare_events.workspace import new_shared_path

SEQUENCE_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)
SIMILARITY = simhash.SimilarityConfig(shingle_words=3, max_distance=2)
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# DuckDB query equivalent to `exact_copies`.
EXACT_COPIES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS text
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents` for Python UDFs: small Arrow batches, partitioned across all cores."""
    arrays.limit_arrow_batch_size(spark)
    return ensure_min_parallelism(read_table(spark, data_dir, "documents"))


def load_packing_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary used for sequence packing."""
    return Vocabulary.load("byte_bpe_50k.json", end_id=2, folder=tokenizer_dir)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word and repetition counts and its quality filter result."""
    docs = read_documents(spark, data_dir)
    model = quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", model.assess(col("text")).alias("own")).select(
        "doc_id", "own.*"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding a quarter of the documents out of training."""
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language.fit_language_model(docs.filter(~is_held_out))
    predictions = docs.select("doc_id", model.identify(col("text")).alias("own"))
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("own.lang").alias("lang_pred"),
        "own.score",
        size("own.spans").alias("n_spans"),
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that occur earlier in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.remove_duplicate_chunks(docs, removed_col="removed")
    return cleaned.select("doc_id", "text", size("removed").alias("n_removed_lines"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's highest id as kept."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).drop("n_chunks")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences and return each piece's position and token id checksum."""
    docs = read_documents(spark, data_dir)
    pieces = packing.tokenise_into_pieces(
        docs, load_packing_vocabulary(tokenizer_dir), SEQUENCE_TOKENS
    )
    checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksums, SEQUENCE_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by weight and report each document's sampled word count and shard positions."""
    mix = mixing.plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    locations = transform(
        "places", lambda loc: concat_ws(":", loc["shard"], loc["position"])
    )
    return mixing.build_mix_report(mix).withColumn("places", concat_ws(" ", locations))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back on similarity to rule-matched URLs."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences that each document declares, with the matching sentence ids."""
    scan_result = license_scan.scan_licenses(col("text")).alias("own")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", scan_result)
        .select(
            "doc_id",
            nullif(array_join("own.licenses", " AND "), lit("")).alias("licenses"),
            "own.family",
            array_join("own.sentence_ids", " ").alias("sentence_ids"),
        )
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each one's location and checksum."""
    output_path = output_dir or new_shared_path(spark, "token_files")
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=1, folder=tokenizer_dir)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), vocabulary, output_path
    )
    stored_tokens = token_files.read_token_files(spark, output_path)
    return stored_tokens.withColumn("ids_crc32", crc32("ids")).drop("ids")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicates(read_documents(spark, data_dir), SIMILARITY)


JOBS = (
    quality_verdicts,
    document_languages,
    without_repeated_lines,
    exact_copies,
    packed_pieces,
    source_mix,
    url_verdicts,
    document_licenses,
    stored_token_ids,
    near_copies,
)
