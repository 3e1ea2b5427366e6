import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from rare_events.llm import jobs
from rare_events.llm.exact_dedup import (
    ChunkingConfig,
    content_defined_chunks,
    find_exact_duplicates,
)
from tests import support
from tests.llm import corpus


def run_reference_sql(table: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", table)
        return pa.table(connection.sql(jobs.EXACT_COPIES_SQL))


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_reference_sql(support.read(medium_dir, "documents"))
    support.assert_same_rows(jobs.exact_copies(spark, medium_dir), expected)


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(mean_bytes=400, hash_bits=3)]
)
def test_handles_edge_cases_and_hash_collisions(spark, as_on_a_cluster, chunking):
    long = corpus.generate_text("long", 60_000)
    first = corpus.generate_text(1, 900)
    second = corpus.generate_text(2, 900)
    texts = [
        long.upper(),
        long + " ",
        long[:-1] + "!",
        "ONE",
        "é A",
        "É a",
        "é a",
        "one\n",
        "\n",
    ]
    texts += [
        f"{first}\n{second}\n",
        f"{second}\n{first}\n",
        "x" * 49_999,
        *["hot"] * 200,
    ]
    rows = corpus.make_edge_case_rows() + list(enumerate(texts))
    actual_df = find_exact_duplicates(
        corpus.make_documents_df(spark, rows), chunking=chunking
    )
    support.assert_same_rows(
        actual_df.drop("n_chunks"), run_reference_sql(corpus.table(rows))
    )


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    base_text = corpus.generate_text(1, 5000)
    rows = [(1, base_text), (2, "A new start. " + base_text)]
    rows += [row for row in corpus.make_edge_case_rows() if row[1] is not None]
    actual = (
        corpus.make_documents_df(spark, rows)
        .select("text", content_defined_chunks(col("text"), 500))
        .collect()
    )
    assert all(chunks and "".join(chunks) == text for text, chunks in actual)
    before, after = (dict(actual)[text] for _, text in rows[:2])
    assert 30 < len(before) < 120 and len(set(before) - set(after)) <= 2


def test_empty_table(spark):
    assert find_exact_duplicates(corpus.make_documents_df(spark, [])).collect() == []
