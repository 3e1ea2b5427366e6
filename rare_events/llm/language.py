"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes, character n-grams and lexicon membership. Learned
transition scores link adjacent labels. Documents have only one label each, so training samples a
bounded set of them and splices their word spans into synthetic code-switched chains with known
word-level labels.
"""

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from rare_events.llm import arrays, crf
from rare_events.llm.examples import SampleLimits, fit_on_executor, sample_examples
from rare_events.llm.text import column

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3)
AFFIX_LENGTHS = (1, 2, 3, 4)
FEATURE_BITS = 17
# A language's lexicon holds its most frequent sampled words, subject to a minimum count.
LEXICON_WORDS, LEXICON_MIN_COUNT = 2000, 3
# Stratify by language so that rare languages are learned as well as common ones.
SAMPLE = SampleLimits(texts=250, characters=1_000_000, strata=200)

_MEAN_RUN_WORDS = 24
_CHAIN_WORDS, _CHAINS_PER_STEP = 64, 64
_MIN_STEPS = 60
_LEARNING_RATE = 0.2
# Batch size limit per task, measured as text bytes times number of languages.
_SLICE_CELLS = 2**24
_PREDICTION_SCHEMA = """
    lang string, score double, spans array<struct<lang: string, first_word: long, n_words: long>>
"""


class Lexicon(NamedTuple):
    """Frequent words, each with a hash of the set of languages whose lexicon contains it."""

    words: pa.Array
    listings: np.ndarray


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """CRF with a weight per language and feature bucket, and a transition score per label pair."""

    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, text: Column) -> Column:
        """Return a struct with the text's dominant language and word-level language spans.

        - `lang`, `score`: the language with the highest expected share of the words that contain a
          letter, and that share. Ties are broken alphabetically.
        - `spans`: runs of words with the same most likely language, with 0-based word offsets.

        Null texts and texts without letters get `und`, score 0 and no spans, as does every text if
        the model has no languages. Each text is decoded as a single chain regardless of length. No
        other column is read, so duplicate rows get identical results and names cannot collide.
        """
        batch_bytes = _SLICE_CELLS // max(len(self.languages), 4)
        return arrays.map_text_batches(
            self._identify_all, text, _PREDICTION_SCHEMA, batch_bytes
        )

    def _identify_all(self, texts: pa.Array) -> pa.Array:
        words = _normalise_words(texts)
        is_scorable = _has_letter(words.vocabulary) & bool(self.languages)
        features = _extract_features(words.vocabulary, self.lexicon)
        # Numbers and symbols carry no signal, so their language is inferred from adjacent words.
        scores = (
            _score_words(self.weights, features, len(is_scorable))
            * is_scorable[:, None]
        )
        potentials = (
            crf.scores_to_potentials(scores).astype(np.float32).take(words.ids, axis=0)
        )
        lengths = np.bincount(words.owners, minlength=len(texts))
        marginals = crf.forward_backward(
            potentials, self.transitions, lengths
        ).marginals()

        word_mask = is_scorable[words.ids]
        lang_counts = np.array(
            [
                np.bincount(words.owners, probs * word_mask, len(texts))
                for probs in marginals.T
            ]
        )
        totals = lang_counts.sum(axis=0)
        names = pa.array([*self.languages, UNDETERMINED])
        predictions = {
            "lang": names.take(
                np.where(totals > 0, lang_counts.argmax(axis=0), len(self.languages))
            ),
            "score": lang_counts.max(axis=0) / np.where(totals > 0, totals, 1),
            "spans": _labels_to_spans(
                marginals.argmax(axis=1), words.owners, totals > 0, names
            ),
        }
        return pa.record_batch(predictions).to_struct_array()


def fit_language_model(
    docs: DataFrame,
    limits: SampleLimits = SAMPLE,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    seed: int = 0,
) -> LanguageModel:
    """Fit the model on a sample, bounded by `limits`, of documents with a non-null language.

    The conditional likelihood of the synthetic chains is maximised with AdaGrad.
    """
    lang = column(lang_col).cast("string")
    labels = docs.select(
        column(id_col).alias("id"), lang.alias("label"), lang.alias("stratum")
    )
    examples = sample_examples(docs, labels, limits, id_col, text_col)
    languages, lexicon, *parameters = fit_on_executor(examples, partial(_fit, seed))
    return LanguageModel(languages, Lexicon(*lexicon), *parameters)


def _fit(seed: int, texts: pa.Array, langs: list[str]) -> tuple:
    languages, text_labels = np.unique(np.array(langs, object), return_inverse=True)
    words = _normalise_words(texts)
    has_letter = _has_letter(words.vocabulary)[words.ids]
    ids = words.ids[has_letter]
    labels = text_labels[words.owners[has_letter]]

    num_labels = max(len(languages), 1)
    model = LanguageModel(
        languages.tolist(),
        _build_lexicon(words.vocabulary, ids, labels),
        np.zeros((num_labels, 2**FEATURE_BITS), np.float32),
        np.zeros((num_labels, num_labels), np.float32),
    )
    parameters = model.weights, model.transitions
    squared_grad_sums = [np.ones_like(param) for param in parameters]
    for batch in _sample_training_chains(len(ids), np.random.default_rng(seed)):
        gradients = _compute_gradients(
            model, words.vocabulary, ids[batch], labels[batch]
        )
        for param, squared_grad_sum, gradient in zip(
            parameters, squared_grad_sums, gradients
        ):
            squared_grad_sum += gradient**2
            param += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return model.languages, tuple(model.lexicon), *parameters


def _normalise_words(texts: pa.Array) -> arrays.TokenizedTexts:
    """Split texts into lowercase words with leading and trailing punctuation stripped."""
    words = arrays.split_words(texts)
    encoded = pc.utf8_lower(
        pc.ascii_trim(words.vocabulary, string.punctuation)
    ).dictionary_encode()
    return arrays.TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[words.ids], words.owners
    )


def _has_letter(vocabulary: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(vocabulary, r"\pL").to_numpy(zero_copy_only=False)


def _build_lexicon(
    vocabulary: pa.Array, ids: np.ndarray, labels: np.ndarray
) -> Lexicon:
    labels_by_word = defaultdict(str)
    for label in np.unique(labels):
        word_ids, counts = np.unique(ids[labels == label], return_counts=True)
        top = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
        for word_id in word_ids[top[counts[top] >= LEXICON_MIN_COUNT]]:
            labels_by_word[word_id] += f"{label},"
    label_set_hashes = arrays.hash_strings(
        pa.array(labels_by_word.values(), pa.string())
    )
    return Lexicon(
        vocabulary.take(np.fromiter(labels_by_word, np.int64)), label_set_hashes
    )


def _extract_features(
    vocabulary: pa.Array, lexicon: Lexicon
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return a (hash buckets, word ids) pair of arrays for each feature family."""
    lexicon_idx = (
        pc.index_in(vocabulary, lexicon.words).fill_null(len(lexicon.words)).to_numpy()
    )
    families = [
        (
            np.append(lexicon.listings, np.uint64(0))[lexicon_idx],
            np.arange(len(vocabulary)),
        )
    ]
    characters = arrays.code_points(vocabulary)
    for length in sorted({*NGRAM_ORDERS, *AFFIX_LENGTHS}):
        hashes, word_ids = arrays.hash_ngrams(*characters, length)
        if length in NGRAM_ORDERS:
            families.append((hashes, word_ids))
        if length in AFFIX_LENGTHS:
            prefixes = np.flatnonzero(np.diff(word_ids, prepend=-1))
            suffixes = np.flatnonzero(np.diff(word_ids, append=-1))
            families += [
                (hashes[indices], word_ids[indices]) for indices in (prefixes, suffixes)
            ]
    return [
        (arrays.buckets(hashes, FEATURE_BITS, family), word_ids)
        for family, (hashes, word_ids) in enumerate(families)
    ]


def _score_words(
    weights: np.ndarray, features: list[tuple], num_words: int
) -> np.ndarray:
    """Sum the feature weights for each word and language."""
    scores = np.zeros((len(weights), num_words))
    for buckets, word_ids in features:
        for lang_scores, lang_weights in zip(scores, weights):
            lang_scores += np.bincount(word_ids, lang_weights.take(buckets), num_words)
    return scores.T


def _sample_training_chains(
    num_words: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield a batch of word indices per training step, made of concatenated random spans."""
    batch_size = _CHAINS_PER_STEP * _CHAIN_WORDS
    for _ in range(max(num_words // batch_size, _MIN_STEPS) if num_words else 0):
        span_ids = np.cumsum(rng.random(batch_size) < 1 / _MEAN_RUN_WORDS)
        yield (
            rng.integers(num_words, size=span_ids[-1] + 1)[span_ids]
            + np.arange(batch_size)
        ) % num_words


def _compute_gradients(
    model: LanguageModel, vocabulary: pa.Array, ids: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return observed minus expected feature and transition counts for a batch of chains."""
    unique_ids, ids = np.unique(ids, return_inverse=True)
    features = _extract_features(vocabulary.take(unique_ids), model.lexicon)
    potentials = crf.scores_to_potentials(
        _score_words(model.weights, features, len(unique_ids))
    )[ids]
    lengths = np.full(_CHAINS_PER_STEP, _CHAIN_WORDS)
    posterior = crf.forward_backward(potentials, model.transitions, lengths)

    observed = np.eye(len(model.weights))[labels]
    buckets, word_ids = map(np.concatenate, zip(*features))
    weight_grads = [
        np.bincount(buckets, np.bincount(ids, errors)[word_ids], 2**FEATURE_BITS)
        for errors in (observed - posterior.marginals()).T
    ]
    successors = np.flatnonzero(np.arange(len(ids)) % _CHAIN_WORDS)
    pair_counts = observed[successors - 1].T @ observed[successors]
    return np.array(
        weight_grads, np.float32
    ), pair_counts - posterior.transition_counts(successors)


def _labels_to_spans(
    labels: np.ndarray,
    text_ids: np.ndarray,
    has_prediction: np.ndarray,
    label_names: pa.Array,
) -> pa.Array:
    """Run-length encode each text's labels into spans. Texts without a prediction get none."""
    starts = np.flatnonzero(np.diff(labels, prepend=-1) | np.diff(text_ids, prepend=-1))
    sizes = np.diff(starts, append=len(labels))
    span_mask = has_prediction[text_ids[starts]]
    starts = starts[span_mask]
    sizes = sizes[span_mask]
    spans = {
        "lang": label_names.take(labels[starts]),
        "first_word": starts - np.searchsorted(text_ids, text_ids[starts]),
        "n_words": sizes,
    }
    offsets = np.searchsorted(
        text_ids[starts], np.arange(len(has_prediction) + 1)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.record_batch(spans).to_struct_array())
