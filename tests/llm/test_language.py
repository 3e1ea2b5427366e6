import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rare_events.llm import crf, jobs, language
from rare_events.sources.tables import read_table
from tests import support
from tests.llm import corpus


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    return language.fit_language_model(docs_df.filter("doc_id % 2 = 0"))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1, 5, 2])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    non_initial_indices = []
    for start, end in pairwise([0, *lengths.cumsum()]):
        word_indices = np.arange(start, end)
        paths = [
            np.array(path, int) for path in product(range(3), repeat=len(word_indices))
        ]
        path_weights = np.exp(
            [
                scores[word_indices, path].sum()
                + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[word_indices, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
        non_initial_indices += list(word_indices[1:])

    posterior = crf.forward_backward(
        crf.scores_to_potentials(scores), transitions, lengths
    )
    assert np.allclose(posterior.marginals(), marginals)
    assert np.allclose(
        posterior.transition_counts(np.array(non_initial_indices)), transition_counts
    )


def test_job_is_accurate_on_held_out_documents(spark, documents, tmp_path):
    held_out = {
        doc["doc_id"]: zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2 for doc in documents
    }
    rows = [
        (doc["doc_id"], doc["text"], "leak" if held_out[doc["doc_id"]] else doc["lang"])
        for doc in documents
    ]
    data_dir = support.write_tables(tmp_path, {"documents": corpus.table(rows)})
    actual = {
        row.doc_id: row for row in jobs.document_languages(spark, data_dir).collect()
    }
    assert {doc_id: row.held_out for doc_id, row in actual.items()} == held_out
    assert all(
        row.lang_pred != "leak" and 0 <= row.score <= 1 for row in actual.values()
    )
    held_out_docs = [doc for doc in documents if held_out[doc["doc_id"]]]
    assert (
        np.mean(
            [actual[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out_docs]
        )
        > 0.97
    )


def test_identifies_language_per_word_in_code_switched_text(spark, model, documents):
    held_out_docs = [
        doc for doc in documents if doc["doc_id"] % 2 and doc["n_chars"] > 2000
    ][:60]
    expected = [
        (word, doc["lang"])
        for doc in held_out_docs
        for word in corpus.split_words(doc["text"])[150:162]
    ]
    text = " ".join(word for word, _ in expected)
    spans = spark.range(1).select(model.identify(lit(text))).first()[0].spans
    labels = [span.lang for span in spans for _ in range(span.n_words)]
    assert [span.first_word for span in spans] == [
        0,
        *np.cumsum([span.n_words for span in spans])[:-1],
    ]
    assert (
        np.mean(
            [label == lang for label, (_, lang) in zip(labels, expected, strict=True)]
        )
        > 0.93
    )
    assert (model.transitions.argmax(axis=1) == np.arange(len(model.languages))).all()


def test_fit_and_identify_handle_edge_cases(spark):
    docs_df = corpus.make_documents_df(spark, corpus.make_edge_case_rows())
    actual = docs_df.select(
        "text", language.fit_language_model(docs_df).identify(col("text"))
    ).collect()
    assert len(actual) == len(corpus.make_edge_case_rows())
    for text, prediction in actual:
        if any(character.isalpha() for character in text or ""):
            assert prediction.lang in ("de", "en") and 0.5 <= prediction.score <= 1
            assert sum(span.n_words for span in prediction.spans) == len(
                corpus.split_words(text)
            )
        else:
            assert tuple(prediction) == ("und", 0, [])


def test_predicts_undetermined_without_training_data(spark):
    empty_df = corpus.make_documents_df(spark, [])
    predicted_lang = language.fit_language_model(empty_df).identify(col("text"))["lang"]
    assert empty_df.select(predicted_lang).collect() == []
    docs_df = corpus.make_documents_df(spark, [(1, "word"), (2, None)])
    assert docs_df.select(predicted_lang).collect() == [("und",)] * 2
