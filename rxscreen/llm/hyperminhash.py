"""Word shingles and their HyperMinHash sketches (Yu and Weber, 2017).

A shingle's hash assigns it to one of 256 buckets. Each bucket's 16-bit register encodes its minimum
hash in a floating-point format: 6 bits for the leading-zero count and 10 bits for the mantissa
that follows. An empty bucket has register 0.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from rxscreen.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    remaining_in_row,
    run_start_mask,
)
from rxscreen.llm.texts import TextBuffer, WordSpans

N_REGISTERS = 256
MANTISSA_BITS = 10


def hash_shingles(column: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles, and per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``n_words`` words yields one shingle, and
    a text without words yields none.
    """
    words = WordSpans.of(TextBuffer.of(column).lowered())
    remaining = remaining_in_row(words.offsets)
    lengths = np.diff(words.offsets)
    padded = np.append(words.hashes(), np.zeros(n_words, np.uint64))
    hashes = np.zeros(len(remaining), np.uint64)
    for shift in range(n_words):
        hashes = hashes * GOLDEN_RATIO_64 + padded[shift : shift + len(remaining)] * (
            remaining > shift
        )
    n_shingles = np.maximum(lengths - n_words + 1, lengths > 0)
    hashes = mix64(hashes[concat_ranges(words.offsets[:-1], n_shingles)])
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_idx = np.flatnonzero(run_start_mask(offsets_to_row_ids(offsets), hashes))
    return hashes[distinct_idx], np.searchsorted(distinct_idx, offsets)


def compute_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers for each sorted set of hashes."""
    register_idx = offsets_to_row_ids(offsets) * N_REGISTERS + (hashes >> 56).view(
        np.int64
    )
    is_bucket_min = run_start_mask(register_idx)
    fraction, exponent = np.frexp((hashes[is_bucket_min] << 8 >> 11 | 1).astype(float))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(offsets) - 1, N_REGISTERS), np.uint16)
    registers.ravel()[register_idx[is_bucket_min]] = (
        54 - exponent
    ) << MANTISSA_BITS | mantissa
    return registers


def build_densification_order() -> np.ndarray:
    """Build a fixed pseudorandom probe order for each bucket.

    Entry ``[a, b]`` packs bucket a's rank in b's probe order (high byte) and a's index (low byte).
    """
    sort_keys = mix64(np.arange(1, N_REGISTERS**2 + 1, dtype=np.uint64)).reshape(
        N_REGISTERS, -1
    )
    np.fill_diagonal(sort_keys, 0)
    ranks = sort_keys.argsort(axis=0).argsort(axis=0)
    return (ranks * N_REGISTERS + np.arange(N_REGISTERS)[:, None]).astype(np.uint16)


def densify(registers: np.ndarray, probe_order: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its probe order (Shrivastava, 2017).

    Otherwise short texts would collide in an LSH band just because most of its buckets are empty.
    """
    dense, is_filled = registers.copy(), registers > 0
    for row in np.flatnonzero(is_filled.any(axis=1) & ~is_filled.all(axis=1)):
        dense[row] = registers[
            row, probe_order[is_filled[row]].min(axis=0) % N_REGISTERS
        ]
    return dense


def registers_per_band(threshold: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width with a false negative rate of at most ``max_miss_rate``.

    The rate is the probability that a pair with similarity ``threshold`` shares no band.
    """
    widths = range(1, N_REGISTERS + 1)
    valid_widths = (
        r for r in widths if (1 - threshold**r) ** (N_REGISTERS // r) <= max_miss_rate
    )
    return max(valid_widths, default=1)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sketch's estimated Jaccard similarity to each other sketch, and the buckets used.

    The second array counts the buckets that are non-empty in either sketch. Registers store only
    a few bits, so the expected number of accidental collisions is subtracted from the matches.
    """
    n_used = np.count_nonzero(other_sketches | sketch, axis=1)
    n_equal = np.count_nonzero(other_sketches == sketch, axis=1) - (
        N_REGISTERS - n_used
    )
    return (n_equal - expected_collisions(size, other_sizes)) / n_used, n_used


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers for two disjoint sets of these sizes.

    A bucket's minimum hash is approximately exponentially distributed. Each leading-zero count
    contributes the probability that both minima fall in its range and have the same mantissa.
    """
    a = size / N_REGISTERS
    b = other_sizes / N_REGISTERS
    lower_bounds = 0.5 ** np.arange(25)
    p_both_above = np.exp(-np.minimum(np.outer(a + b, lower_bounds), 50))
    p_collision = (
        a
        * b
        / (a + b)
        * (np.diff(p_both_above) @ lower_bounds[1:])
        / (1 << MANTISSA_BITS)
    )
    return N_REGISTERS * p_collision
