"""Quality filter: count-based heuristics, followed by a calibrated classifier on hashed n-grams.

The classifier is a logistic regression over word and character n-grams. It is fitted on a bounded
sample of labelled texts and then scores every text in full, in Arrow batches and without a shuffle.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from rare_events.llm import arrays
from rare_events.llm.calibration import Calibration, fit_calibration, sigmoid
from rare_events.llm.examples import SampleLimits, fit_on_executor, sample_examples
from rare_events.llm.text import column

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5
WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (2, 3)
FEATURE_BITS = 18
# The strata are random, so the sample preserves the class balance. 4,000 texts in total.
SAMPLE = SampleLimits(texts=250, characters=1_000_000, strata=16)

_FOLDS = 4
_EPOCHS = 4
_MIN_UPDATES = 4000
_LEARNING_RATE = 4.0
_SLICE_BYTES = 2**19
_ASSESSMENT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, probability double
"""


class QualityThresholds(NamedTuple):
    """Thresholds a text must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_probability: float = 0.5

    def failed(self, counts: dict[str, np.ndarray]) -> np.ndarray:
        """Return a mask of the texts with too few words or too many repeated words."""
        num_words = counts["n_words"]
        num_repeated = counts["n_repeat_words"]
        return (num_words < self.min_words) | (
            100 * num_repeated > self.max_repeat_percent * num_words
        )


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A linear classifier with one weight per n-gram bucket and sigmoid calibration."""

    weights: np.ndarray
    bias: float
    calibration: Calibration
    thresholds: QualityThresholds

    def assess(self, text: Column) -> Column:
        """Return a struct with a text's quality metrics and filter decision.

        - `n_words`, `word_chars`, `n_symbols`: words, their characters, `SYMBOL_PATTERN` matches.
        - `n_dup_lines`: non-blank lines that duplicate an earlier line.
        - `n_repeat_words`: words covered by a 5-gram that occurs more than once in the text.
        - `base_failed`: too few words, or too many repeated words.
        - `probability`: probability of high quality, given that the text passes those heuristics.
        - `kept`: not `base_failed`, and the probability is at or above its threshold.

        A null text is treated as empty: its counts are 0 and it fails. Texts are never truncated.
        No other column is read, so duplicate rows get identical results and names cannot collide.
        """

        def assess_batch(texts: pa.Array) -> pa.Array:
            words = arrays.split_words(texts)
            counts = _counts(texts, words)
            text_indices, buckets, values = _extract_features(texts, words)
            margins = (
                np.bincount(text_indices, values * self.weights[buckets], len(texts))
                + self.bias
            )
            probability = self.calibration.probabilities(margins)
            failed = self.thresholds.failed(counts)
            passed = ~failed & (probability >= self.thresholds.min_probability)
            decision = {
                "base_failed": failed,
                "kept": passed,
                "probability": probability,
            }
            return pa.record_batch(counts | decision).to_struct_array()

        return arrays.map_text_batches(
            assess_batch, text, _ASSESSMENT_SCHEMA, _SLICE_BYTES
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    limits: SampleLimits = SAMPLE,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit a model on a sample of labelled documents (1 is high quality), bounded by `limits`.

    Training uses only texts that pass the heuristics, since the classifier decides only on those.
    Otherwise it would learn to penalise all short texts, including high-quality ones.

    One regression is fitted per held-out fold. The model is their average, calibrated on their
    out-of-fold scores. Unless both classes are present, every text gets the smoothed positive rate,
    which is 0.5 when there are no labels.
    """
    stratified_labels = labels.select(
        column(id_col).alias("id"),
        (column(label_col).cast("int") == 1).alias("label"),
        pmod(F.hash(column(id_col)), limits.strata).alias("stratum"),
    )
    examples = sample_examples(docs, stratified_labels, limits, id_col, text_col)
    weights, bias, calibration_params = fit_on_executor(
        examples, partial(_fit, thresholds)
    )
    return QualityModel(weights, bias, Calibration(*calibration_params), thresholds)


def _fit(thresholds: QualityThresholds, texts: pa.Array, labels: list[bool]) -> tuple:
    rows, targets = _build_training_rows(texts, labels, thresholds)
    weights, biases = _fit_sgd(rows, targets)
    out_of_fold_scores = [
        values @ weights[buckets, row_index % _FOLDS] + biases[row_index % _FOLDS]
        for row_index, (buckets, values) in enumerate(rows)
    ]
    return (
        weights.mean(axis=1),
        float(biases.mean()),
        tuple(fit_calibration(out_of_fold_scores, targets)),
    )


def _counts(texts: pa.Array, words: arrays.TokenizedTexts) -> dict[str, np.ndarray]:
    def sum_by_text(per_word: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(words.owners, per_word, len(texts)).astype(np.int64)

    return {
        "n_words": sum_by_text(),
        "word_chars": sum_by_text(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        ),
        "n_symbols": sum_by_text(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN).to_numpy()[
                words.ids
            ]
        ),
        "n_dup_lines": np.fromiter(
            map(_count_duplicate_lines, texts.cast(pa.binary()).to_pylist()), "i8"
        ),
        "n_repeat_words": sum_by_text(_repeated_ngram_mask(words)),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_ngram_mask(words: arrays.TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats exactly within its text."""
    starts = np.flatnonzero(
        words.owners[: 1 - REPEAT_WINDOW] == words.owners[REPEAT_WINDOW - 1 :]
    )
    ngrams = {shift: words.ids[starts + shift] for shift in range(REPEAT_WINDOW)}
    is_repeated = pd.DataFrame(ngrams | {"text": words.owners[starts]}).duplicated(
        keep=False
    )
    mask = np.zeros(len(words.ids), bool)
    mask[starts[is_repeated.to_numpy(), None] + np.arange(REPEAT_WINDOW)] = True
    return mask


def _extract_features(
    texts: pa.Array, words: arrays.TokenizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as arrays of text index, bucket and value, sorted by text index.

    Each value is the square root of the bucket's relative frequency among the text's n-grams, so
    vectors have unit L2 norm regardless of text length.
    """
    word_hashes = arrays.hash_strings(words.vocabulary)[words.ids]
    characters = arrays.code_points(texts)
    ngrams = [
        arrays.hash_ngrams(word_hashes, words.owners, order) for order in WORD_ORDERS
    ]
    ngrams += [arrays.hash_ngrams(*characters, order) for order in CHARACTER_ORDERS]
    keys = [
        indices << FEATURE_BITS | arrays.buckets(hashes, FEATURE_BITS)
        for hashes, indices in ngrams
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    text_indices = keys >> FEATURE_BITS
    frequencies = counts / np.bincount(text_indices, counts)[text_indices]
    return text_indices, keys & (2**FEATURE_BITS - 1), np.sqrt(frequencies)


def _build_training_rows(
    all_texts: pa.Array, all_labels: list[bool], thresholds: QualityThresholds
) -> tuple[list[tuple], list[bool]]:
    """Return the (buckets, values) features and labels of the examples that pass the heuristics."""
    rows, targets = [], []
    for batch_slice in arrays.iter_text_slices(all_texts, _SLICE_BYTES):
        texts = all_texts[batch_slice]
        labels = all_labels[batch_slice]
        words = arrays.split_words(texts)
        text_indices, buckets, values = _extract_features(texts, words)
        for text_index in np.flatnonzero(~thresholds.failed(_counts(texts, words))):
            span = slice(*np.searchsorted(text_indices, [text_index, text_index + 1]))
            rows.append(
                (buckets[span].astype(np.int32), values[span].astype(np.float32))
            )
            targets.append(labels[text_index])
    return rows, targets


def _fit_sgd(rows: list[tuple], targets: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    """Minimise log-loss by stochastic gradient descent, with a weight column per held-out fold."""
    weights = np.zeros((2**FEATURE_BITS, _FOLDS), np.float32)
    biases = np.zeros(_FOLDS, np.float32)
    num_updates = max(_EPOCHS * len(rows), _MIN_UPDATES) if rows else 0
    for update in range(num_updates):
        row_index = update % len(rows)
        buckets, values = rows[row_index]
        active_weights = weights.take(buckets, axis=0)
        steps = sigmoid(values @ active_weights + biases) - float(targets[row_index])
        steps *= _LEARNING_RATE * (1 - update / num_updates)
        steps[row_index % _FOLDS] = 0
        weights[buckets] = active_weights - np.outer(values, steps)
        biases -= 0.1 * steps
    return weights, biases
