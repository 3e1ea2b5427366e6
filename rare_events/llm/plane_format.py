"""File format for token ids: chunks of transposed, separately compressed planes.

Ids are unsigned 32-bit integers. Chunks have a fixed size, except that the last may be shorter.
Each chunk is transposed into 4 byte planes or 32 bit planes, least significant first, and each
plane is one Zstandard frame. The high-order planes are nearly constant, so they compress very well.

    planes of chunk 0, planes of chunk 1, ...
    chunk index      the byte offset of every plane, plus the end offset of the last, as uint64
    document index   an Arrow stream of `doc_id` and `n_tokens`
    trailer          see `_TRAILER_FORMAT`

All numbers are little-endian.
"""

import struct
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from rare_events.llm.tokenization import ID_TYPE

_MAGIC = b"IDPLANE1"
# Offsets of the two indexes, ids per chunk, bits per plane, and the magic bytes.
_TRAILER_FORMAT = "<QQII8s"


class PlaneLayout(NamedTuple):
    """Chunk size and plane width of a token file. A chunk is the unit of random access."""

    chunk_ids: int = 65_536
    plane_bits: int = 8

    @property
    def planes(self) -> int:
        return 8 * ID_TYPE.itemsize // self.plane_bits


def to_planes(token_ids: np.ndarray, plane_bits: int) -> np.ndarray:
    """Transpose token ids into one row of bytes per plane."""
    planes = token_ids.astype(ID_TYPE).view(np.uint8).reshape(-1, ID_TYPE.itemsize).T
    if plane_bits == 1:
        planes = np.packbits(
            np.unpackbits(planes, 0, bitorder="little"), 1, bitorder="little"
        )
    return np.ascontiguousarray(planes)


def from_planes(planes: np.ndarray, plane_bits: int) -> np.ndarray:
    """Reconstruct token ids. For bit planes, the result is zero-padded to a multiple of eight."""
    if plane_bits == 1:
        planes = np.packbits(
            np.unpackbits(planes, 1, bitorder="little"), 0, bitorder="little"
        )
    return planes.T.ravel().view(ID_TYPE)


class PlaneWriter:
    """Appends documents to an open file, buffering less than one chunk of token ids."""

    def __init__(self, sink: pa.NativeFile, layout: PlaneLayout):
        self._sink, self._layout = sink, layout
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._waiting = np.empty(0, ID_TYPE)
        self._offsets = [0]
        self._documents = []

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents, given their concatenated `token_ids` and per-document `lengths`."""
        self._documents.append(
            pa.record_batch({"doc_id": doc_ids, "n_tokens": lengths})
        )
        self._waiting = np.concatenate([self._waiting, token_ids])
        while len(self._waiting) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> pa.Table:
        """Flush the buffer, write the indexes and trailer, and return the document index."""
        if len(self._waiting):
            self._write_chunk()
        documents = pa.Table.from_batches(self._documents)
        self._sink.write(np.array(self._offsets, "<u8").tobytes())
        doc_index_offset = self._sink.tell()
        with pa.ipc.new_stream(self._sink, documents.schema) as stream:
            stream.write_table(documents)
        self._sink.write(
            struct.pack(
                _TRAILER_FORMAT,
                self._offsets[-1],
                doc_index_offset,
                *self._layout,
                _MAGIC,
            )
        )
        return documents

    def _write_chunk(self) -> None:
        chunk, self._waiting = np.split(self._waiting, [self._layout.chunk_ids])
        for plane in to_planes(chunk, self._layout.plane_bits):
            self._sink.write(self._compressor.compress(plane))
            self._offsets.append(self._sink.tell())


class PlaneReader:
    """Random-access reader for an open file. Works without Spark, so training jobs can use it."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        trailer_offset = source.size() - struct.calcsize(_TRAILER_FORMAT)
        trailer = self._bytes(max(trailer_offset, 0), source.size())
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file.")
        chunk_index_offset, doc_index_offset, *layout, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self.layout = PlaneLayout(*layout)
        self.documents = pa.ipc.open_stream(
            self._bytes(doc_index_offset, trailer_offset)
        ).read_all()
        self._offsets = np.frombuffer(
            self._bytes(chunk_index_offset, doc_index_offset), "<u8"
        ).tolist()

    def ids(self, start: int, count: int) -> np.ndarray:
        """Return `count` ids (at least one) from position `start`, reading only their chunks."""
        chunk_size = self.layout.chunk_ids
        chunk_indices = range(start // chunk_size, -(-(start + count) // chunk_size))
        return np.concatenate([self._chunk(index) for index in chunk_indices])[
            start % chunk_size :
        ][:count]

    def _chunk(self, index: int) -> np.ndarray:
        offsets = self._offsets[
            index * self.layout.planes : (index + 1) * self.layout.planes + 1
        ]
        frames = self._bytes(offsets[0], offsets[-1])
        planes = [
            np.frombuffer(zstandard.decompress(frames[start:end]), np.uint8)
            for start, end in pairwise(offset - offsets[0] for offset in offsets)
        ]
        return from_planes(np.stack(planes), self.layout.plane_bits)[
            : self.layout.chunk_ids
        ]

    def _bytes(self, start: int, end: int) -> bytes:
        return self._source.read_at(end - start, start)
