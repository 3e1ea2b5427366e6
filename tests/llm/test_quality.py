from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from rare_events.llm import jobs, quality
from rare_events.llm.calibration import fit_calibration, sigmoid
from rare_events.llm.examples import SampleLimits, sample_examples
from rare_events.sources.tables import read_table
from tests import support
from tests.llm import corpus

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str | None) -> tuple:
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "labels").where("doc_id % 3 > 0")
    return quality.fit_quality_model(
        read_table(spark, medium_dir, "documents"), labels_df
    )


def test_job_matches_reference_counts_for_every_document(spark, medium_dir, documents):
    rows_by_id = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, medium_dir).collect()
    }
    assert len(rows_by_id) == len(documents)
    for document in documents:
        row = rows_by_id[document["doc_id"]]
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(
            document["text"]
        )
        assert row.kept == (not row.base_failed and row.probability >= 0.5)


def test_edge_case_rows_and_rule_boundaries(spark, model):
    ngram = "a b c d e "
    texts = [
        ngram + corpus.generate_text(1, n_words) + " " + ngram for n_words in (39, 40)
    ]
    texts += [
        corpus.generate_text(2, 9),
        corpus.generate_text(2, 10),
        "a a a a a a",
        "x\nx\n \n \nx\r\n<#>",
    ]
    rows = corpus.make_edge_case_rows() + list(enumerate(texts))
    results = (
        corpus.make_documents_df(spark, rows)
        .select("text", model.assess(col("text")))
        .collect()
    )
    assert len(results) == len(rows)
    for text, verdict in results:
        assert tuple(verdict[name] for name in COUNT_COLUMNS) == reference_counts(text)
        assert 0 <= verdict.probability <= 1 and not (
            verdict.kept and verdict.base_failed
        )
    assert [reference_counts(text)[-1] for text in texts[:4]] == [
        True,
        False,
        True,
        False,
    ]


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir, model):
    held_out_labels_df = read_table(spark, medium_dir, "labels").where("doc_id % 3 = 0")
    docs_df = read_table(spark, medium_dir, "documents").join(
        held_out_labels_df, "doc_id"
    )
    scored = docs_df.select("quality", model.assess(col("text")).alias("own"))
    scored = scored.select("quality", "own.*").toPandas()
    passed_rules = scored[~scored.base_failed]
    assert passed_rules.kept[passed_rules.quality == 1].all()
    assert (~scored.kept[scored.quality == 0]).mean() >= 0.9
    assert np.mean((passed_rules.probability - passed_rules.quality) ** 2) < 0.01


def test_classifier_keeps_short_high_quality_texts(spark, medium_dir, documents, model):
    labels = support.read(medium_dir, "labels").to_pylist()
    positive_ids = {
        row["doc_id"]
        for row in labels
        if row["quality"] == 1 and row["doc_id"] % 3 == 0
    }
    truncated_rows = [
        (doc["doc_id"], " ".join(doc["text"].split()[:12])) for doc in documents
    ]
    docs_df = corpus.make_documents_df(
        spark, [row for row in truncated_rows if row[0] in positive_ids]
    )
    assert all(
        verdict.kept or verdict.base_failed
        for (verdict,) in docs_df.select(model.assess(docs_df.text)).collect()
    )


@pytest.mark.parametrize(
    "marks, expected", [([], 0.5), ([(-5, 1), (906, 1), (905, None)], 0.75)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, marks, expected):
    docs_df = corpus.make_documents_df(spark, corpus.make_edge_case_rows())
    labels_df = spark.createDataFrame(marks * 2, "doc_id long, quality int")
    verdict = quality.fit_quality_model(docs_df, labels_df).assess(col("text"))
    assert np.allclose(docs_df.select(verdict["probability"]).collect(), expected)
    assert corpus.make_documents_df(spark, []).select(verdict).collect() == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [(doc_id, corpus.generate_text(doc_id, 20)) for doc_id in range(200)]
    labels_df = spark.range(200).selectExpr("id", "true AS label", "id % 2 AS stratum")

    def sample_texts(limits, num_partitions=3):
        docs_df = corpus.make_documents_df(spark, rows, num_partitions)
        sampled_rows = sample_examples(
            docs_df, labels_df, limits, "doc_id", "text"
        ).collect()
        return sorted(row.text for row in sampled_rows)

    assert len(sample_texts(SampleLimits(7, 10_000, 2))) == 14
    texts = sample_texts(SampleLimits(7, 400, 2))
    assert 0 < sum(map(len, texts)) <= 800 and texts == sample_texts(
        SampleLimits(7, 400, 2), 1
    )
    with pytest.raises(ValueError, match="classes"):
        sample_texts(SampleLimits(7, 400, 1))


def test_calibration_recovers_a_known_sigmoid():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=50_000)
    calibration = fit_calibration(
        scores, rng.random(len(scores)) < sigmoid(2 * scores - 1)
    )
    assert calibration == pytest.approx((2, -1), abs=0.06)
    assert fit_calibration([-1, 1], [False, True], [8, 8]).probabilities(
        1.0
    ) == pytest.approx(0.9)
