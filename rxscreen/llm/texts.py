"""Vectorized byte, character and word operations on Arrow text columns, without per-item objects."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxscreen.llm.arrays import (
    GOLDEN_RATIO_64,
    bounded_slices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

# Sized so that the intermediate arrays for one slice fit in the CPU cache.
SLICE_BYTES = 1 << 18


class TextBuffer(NamedTuple):
    """Contiguous buffer of byte strings: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Build a buffer from a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        if len(column) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def lowered(self) -> TextBuffer:
        """Return a copy with ASCII letters converted to lowercase."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return TextBuffer(
            self.data + is_upper.view(np.uint8) * np.uint8(32), self.offsets
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> TextBuffer:
        """Copy the given spans of ``data`` into a new buffer. Spans may overlap."""
        return TextBuffer(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit content hash for each span of ``data``."""
        lengths = ends - starts
        n_chunks = (lengths + 7) >> 3
        chunk_offsets = concat_ranges(np.zeros_like(starts), n_chunks) << 3
        excess_bits = (
            np.maximum(chunk_offsets + 8 - np.repeat(lengths, n_chunks), 0).view(
                np.uint64
            )
            << 3
        )
        chunks = (
            self.octets()[np.repeat(starts, n_chunks) + chunk_offsets] << excess_bits
        )
        sums = row_sums(
            mix64(chunks + chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(n_chunks),
            np.uint64,
        )
        return mix64(sums + lengths.view(np.uint64))


class WordSpans(NamedTuple):
    """Byte spans of words delimited by ASCII whitespace. ``offsets`` groups the words by text."""

    texts: TextBuffer
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer) -> WordSpans:
        """Tokenize on ASCII whitespace: space, and tab through carriage return."""
        is_word_byte = (texts.data != ord(" ")) & (texts.data - np.uint8(ord("\t")) > 4)
        is_continuation = np.zeros(len(is_word_byte) + 1, bool)
        is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_continuation[texts.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
        return cls(
            texts, is_word_byte, starts, ends, np.searchsorted(starts, texts.offsets)
        )

    def to_arrow(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        return TextBuffer(
            self.texts.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        ).to_arrow()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        return self.texts.hash_spans(self.starts, self.ends)

    def ending_hashes(self, n_bytes: int) -> np.ndarray:
        """Compute a 64-bit hash of each word's suffix of ``n_bytes``, which must be at most 8."""
        lengths = np.minimum(self.ends - self.starts, n_bytes)
        return mix64(
            self.texts.octets()[self.ends - lengths]
            << ((8 - lengths).view(np.uint64) << 3)
        )


def to_code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column of valid UTF-8 into Unicode code points and per-text offsets."""
    code_points = np.frombuffer(
        str(TextBuffer.of(column).data, "utf-8").encode("utf-32-le"), np.uint32
    )
    return code_points, lengths_to_offsets(
        pc.utf8_length(column.cast(pa.string())).fill_null(0).to_numpy()
    )


def iter_text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices that split a text column into chunks of about ``max_bytes``."""
    return bounded_slices(
        lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy()), max_bytes
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``max_bytes`` in its ``text`` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes):
            yield batch[row_slice]
