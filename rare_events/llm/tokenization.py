"""Tokenize documents using a vocabulary file from the `tokenizers` library."""

import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rare_events.llm import arrays

ID_TYPE = np.dtype("<u4")
# Each worker caches token ids for the first short words it sees, at about 150 bytes per entry.
MEMO_WORDS, MEMO_WORD_BYTES = 650_000, 48

_SLICE_BYTES = 2**20
_ENCODE_BYTES = 2**12
_PROBE_TEXT = "It's  a test, isn't it?\n\nNew line.\n Ünïcode 語  x\t3.14; end "


def _byte_set(members: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_WHITESPACE = _byte_set(b" \n")
_PUNCTUATION = _byte_set(b".,;:!?*#$%&@()")
_LETTERS = _byte_set(value for value in range(128) if chr(value).isalpha())
# Every byte except the leading bytes of UTF-8 whitespace characters and special tokens.
_WORD_STARTS = ~_byte_set([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3, *b"<["])


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer and the end token id appended to every document."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Load a file from `folder` (default `$TOKENIZER_DIR`). Executors do not need the file."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id)


def make_encoder_getter(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], "Encoder"]:
    """Return a getter for the Python worker's encoder, whose word cache is reused across tasks."""
    # A worker deserializes a broadcast variable once and reuses it for all of its tasks.
    broadcast = spark.sparkContext.broadcast(asdict(vocabulary))

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(Vocabulary(**broadcast.value))
        return broadcast.value["encoder"]

    return get_encoder


def ids_to_binary(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split `ids` by `lengths` and serialize each sequence as little-endian uint32 values."""
    offsets = (np.append(0, lengths.cumsum()) * ID_TYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(ids.astype(ID_TYPE, copy=False)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


class Encoder:
    """Encodes each distinct word once, which is several times faster than encoding whole texts.

    Texts are split only where byte-level tokenizers already place a token boundary. If splitting
    changes the output, e.g. because the tokenizer adds a prefix, whole texts are encoded instead.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Each task has one core, so the library's thread pool would only waste time and memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = vocabulary.end_id
        self._memo: dict[bytes, bytes] = {}
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = pa.array([_PROBE_TEXT, *(f"a\n\n{token}  b" for token in added_tokens)])
        whole, split = (
            b"".join(self._each(texts)) for texts in (probe, _pretokenise(probe)[0])
        )
        self._by_words = whole == split

    def batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield (rows, flat token ids, token counts) per batch slice. `text` must be non-null."""
        for batch in batches:
            for span in arrays.iter_text_slices(batch["text"], _SLICE_BYTES):
                ids, ends = self._encode(batch["text"][span])
                yield batch[span], np.insert(ids, ends, self._end_id), np.diff(
                    ends, prepend=0
                ) + 1
        arrays.release_memory()

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the end offset of each text."""
        if self._by_words:
            words, ends = _pretokenise(texts)
            words = words.dictionary_encode()
            id_lists = _unpack_ids(self._remembered(words.dictionary)).take(
                words.indices
            )
        else:
            id_lists = _unpack_ids(list(self._each(texts)))
            ends = np.arange(1, len(texts) + 1)
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[ends]

    def _remembered(self, words: pa.Array) -> list[bytes]:
        keys = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        encoded = list(map(self._memo.get, keys))
        misses = [index for index, ids in enumerate(encoded) if ids is None]
        for index, ids in zip(
            misses, self._each(words.take(np.array(misses, np.intp)))
        ):
            encoded[index] = ids
            if len(self._memo) < MEMO_WORDS and len(keys[index]) <= MEMO_WORD_BYTES:
                self._memo[keys[index]] = ids
        return encoded

    def _each(self, strings: pa.Array) -> Iterator[bytes]:
        for span in arrays.iter_text_slices(strings, _ENCODE_BYTES):
            batch = strings[span].to_numpy(zero_copy_only=False).tolist()
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()


def _unpack_ids(packed: list[bytes]) -> pa.Array:
    offsets = (
        np.append(0, np.fromiter(map(len, packed), np.int64).cumsum())
        // ID_TYPE.itemsize
    )
    return pa.LargeListArray.from_arrays(
        offsets, np.frombuffer(b"".join(packed), np.uint32)
    )


def _pretokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before the last whitespace preceding a word, and between a letter and punctuation.

    Returns the segments and the cumulative segment count at the end of each text.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = _WHITESPACE.take(data[:-1]) & _WORD_STARTS.take(data[1:])
    is_split[1:-1] |= _LETTERS.take(data[:-1]) & _PUNCTUATION.take(data[1:])
    # The next text's first word must not trigger a split before this text's last byte.
    is_split[bounds - 1] = False
    is_split[bounds] = True
    splits = np.flatnonzero(is_split)
    segments = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    return segments, np.searchsorted(splits, bounds[1:])
