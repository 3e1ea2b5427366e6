from collections import Counter

import pytest

import corpus_pipeline
from tests import support
from tests.llm import corpus
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_packing import reference_pieces, validate_and_count_sequences
from tests.llm.test_quality import reference_counts
from tests.llm.test_simhash import reference_components


def test_each_stage_processes_full_output_of_previous_stage(spark, small_dir, tmp_path):
    input_rows = [
        tuple(doc.values()) for doc in support.read(small_dir, "documents").to_pylist()
    ]
    docs_df = corpus.make_documents_df(spark, input_rows + corpus.make_edge_case_rows())
    labels = support.read(small_dir, "labels")
    data_dir = support.write_tables(
        tmp_path, {"documents": docs_df.toArrow(), "labels": labels}
    )
    packed = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    filtered, line_deduped, near_deduped, mixed = (
        stage_df.collect() for stage_df in stage_dfs
    )

    retained_ids = {row.doc_id for row in filtered}
    quality_by_id = {label["doc_id"]: label["quality"] for label in labels.to_pylist()}
    for doc_id, text, *_ in input_rows:
        if doc_id in quality_by_id:
            assert (doc_id in retained_ids) == (
                quality_by_id[doc_id] == 1 and not reference_counts(text)[-1]
            )

    expected = (
        row[:2]
        for row in reference_line_dedup(filtered).elements()
        if corpus.split_words(row[1])
    )
    assert Counter(row[:2] for row in line_deduped) == Counter(expected)
    assert all(row.n_chars == len(row.text) for row in line_deduped)

    assert {row.doc_id for row in near_deduped} == {
        canonical_id for _, _, canonical_id in reference_components(line_deduped)
    }
    assert set(near_deduped) <= set(line_deduped) and len(set(near_deduped)) == len(
        near_deduped
    )

    def count_words(rows: list) -> int:
        return sum(len(corpus.split_words(row.text)) for row in rows)

    assert set(mixed) < set(near_deduped) and max(Counter(mixed).values()) == 3
    assert count_words(mixed) == pytest.approx(count_words(near_deduped), rel=0.25)

    assert Counter(row[:4] for row in packed) == Counter(
        piece[:4] for piece in reference_pieces(mixed, 1024).elements()
    )
    assert validate_and_count_sequences(packed, 1024) > 0


def test_empty_tables(spark, small_dir, tmp_path):
    tables = {
        name: support.read(small_dir, name).slice(0, 0)
        for name in ("documents", "labels")
    }
    assert (
        corpus_pipeline.run(spark, support.write_tables(tmp_path, tables)).collect()
        == []
    )
