"""Vectorized SentencePiece encoding and decoding of Arrow columns."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from rxscreen.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
)
from rxscreen.llm.piece_lattice import Lattice
from rxscreen.llm.texts import SLICE_BYTES, TextBuffer, to_code_points, iter_text_slices

# SentencePiece's space marker, and the unknown piece's surface and penalty below the minimum score.
SPACE_MARK = "▁"
UNKNOWN_MARK = " ⁇ "
UNKNOWN_PENALTY = 10
# Input bytes per lattice batch. The lattice needs about 150 bytes of memory per input byte.
LATTICE_BYTES = 1 << 17


class SentencePieceCodec:
    """Tokenizer for a serialized ``bpe`` or ``unigram`` SentencePiece model with byte fallback.

    The ``sentencepiece`` package is only used to parse the model and normalize text. Models with
    user-defined or unused pieces are not supported.
    """

    def __init__(self, model: bytes, model_type: str = "bpe"):
        if model_type not in ("bpe", "unigram"):
            raise ValueError(f"Unsupported model type {model_type!r}")
        self._model = processor = SentencePieceProcessor(model_proto=model)
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if processor.unk_id() in self._byte_ids:
            raise ValueError(
                "The model has no byte fallback, so it could not restore every text"
            )
        self._adds_space = processor.normalize("a").startswith(SPACE_MARK)

        ids = range(len(processor))
        special_surfaces = {
            piece_id: b"" for piece_id in ids if processor.is_control(piece_id)
        }
        special_surfaces |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._byte_ids.tolist())
        }
        special_surfaces[processor.unk_id()] = UNKNOWN_MARK.encode()
        pieces = [
            None if piece_id in special_surfaces else processor.id_to_piece(piece_id)
            for piece_id in ids
        ]
        surfaces = [(piece or "").replace(SPACE_MARK, " ").encode() for piece in pieces]
        self._surfaces = pa.array(
            [special_surfaces.get(piece_id, surfaces[piece_id]) for piece_id in ids]
        )
        self._opens_word = np.array(
            [(piece or "").startswith(SPACE_MARK) for piece in pieces]
        )
        scores = [processor.get_score(piece_id) for piece_id in ids]
        scores[processor.unk_id()] = min(scores) - UNKNOWN_PENALTY
        self.lattice = Lattice(
            pieces, scores, processor.unk_id(), merges=model_type == "bpe"
        )

        piece_buffer = TextBuffer.of(pa.array(pieces, pa.string()))
        inner_positions = np.setdiff1d(
            np.arange(len(piece_buffer.data)), piece_buffer.offsets
        )
        self._parts = np.ones((256, 256), bool)
        self._parts[
            piece_buffer.data[inner_positions - 1], piece_buffer.data[inner_positions]
        ] = False
        self._parts[:, 0x80:0xC0] = False

    @classmethod
    def load(cls, path: str | Path, model_type: str = "bpe") -> SentencePieceCodec:
        """Load a local ``.model`` file. The model is serialized with the tasks that use it."""
        return cls(Path(path).read_bytes(), model_type)

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's text normalization, including its space markers."""
        return pa.array(
            map(self._model.normalize, texts.to_pylist()), pa.string(), size=len(texts)
        )

    def words(self, normalized: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize by splitting between any two bytes that are never adjacent within a piece.

        Every lattice path passes through these boundaries, so the resulting *words* can be encoded
        independently. Returns the words and each text's offsets into them.
        """
        data, offsets = TextBuffer.of(normalized)
        is_boundary = np.ones(len(data) + 1, bool)
        for start in range(1, len(data), SLICE_BYTES):
            chunk = data[start - 1 : start + SLICE_BYTES].astype(np.intp)
            is_boundary[start : start + len(chunk) - 1] = self._parts.take(
                chunk[:-1] << 8 | chunk[1:]
            )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return TextBuffer(data, boundaries).to_arrow(), np.searchsorted(
            boundaries, offsets
        )

    def encode(self, normalized: pa.Array) -> pa.ListArray:
        """Encode normalized texts as piece ids. Each distinct word is tokenized only once."""
        words, offsets = self.words(normalized)
        words = words.dictionary_encode()
        slices = iter_text_slices(words.dictionary, LATTICE_BYTES)
        encoded_chunks = [self._spell(words.dictionary[rows]) for rows in slices]
        ids = (
            pa.chunked_array(encoded_chunks, pa.list_(pa.int32()))
            .combine_chunks()
            .take(words.indices)
        )
        return to_list_array(ids.values, ids.offsets.to_numpy()[offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. Null and out-of-range ids map to the unknown piece."""
        ids, offsets = from_list_array(id_lists)
        in_range = (ids >= 0) & (ids < len(self._surfaces))
        ids = np.where(in_range, ids, self.lattice.unknown).astype(np.int32)
        data, piece_offsets = TextBuffer.of(self._surfaces.take(ids))
        texts = TextBuffer(data, piece_offsets[offsets])
        nonempty_rows = np.flatnonzero(np.diff(texts.offsets) > 0)
        first_nonempty_piece = (
            np.searchsorted(piece_offsets, texts.offsets[nonempty_rows], "right") - 1
        )
        has_dummy_prefix = np.zeros(len(id_lists), bool)
        has_dummy_prefix[nonempty_rows] = (
            self._opens_word[ids[first_nonempty_piece]] & self._adds_space
        )
        texts = texts.to_arrow()
        return pc.if_else(
            has_dummy_prefix, pc.binary_replace_slice(texts, 0, 1, b""), texts
        )

    def _spell(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as its best lattice path, with byte fallback for unknown characters."""
        code_points, offsets = to_code_points(words)
        ids, ends = self.lattice.best_paths(code_points, offsets)
        unknown_indices = np.flatnonzero(ids == self.lattice.unknown)
        unknown_chars = code_points[ends[unknown_indices]]
        id_counts = np.ones(len(ids), np.int64)
        id_counts[unknown_indices] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        starts = lengths_to_offsets(id_counts)
        ids = ids[offsets_to_row_ids(starts)]
        fallback_bytes = np.frombuffer(
            unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[concat_ranges(starts[unknown_indices], id_counts[unknown_indices])] = (
            self._byte_ids[fallback_bytes]
        )
        return to_list_array(
            ids.astype(np.int32), starts[np.searchsorted(ends, offsets)]
        )
