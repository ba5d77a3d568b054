"""Suffix array construction for a block of texts by prefix-free parsing (Boucher et al., 2019).

A *trigger* is a window of ``TRIGGER_BYTES`` bytes whose rolling hash is below a threshold. A
*phrase* runs from one trigger through the next. The distinct phrases form the *dictionary*, and the
texts encoded as phrase sequences form the *parse*; both are small for repetitive texts. No phrase
suffix longer than a trigger is a proper prefix of another. Positions can therefore be sorted by
their dictionary suffixes, with ties broken by the parse suffixes that follow them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rxscreen.llm.arrays import (
    GOLDEN_RATIO_64,
    MIX_MULTIPLIERS,
    remaining_in_row,
    run_start_mask,
)
from rxscreen.llm.texts import TextBuffer

TRIGGER_BYTES = 16
BYTES_PER_TRIGGER = 48


def rolling_hashes(texts: TextBuffer) -> np.ndarray:
    """Hash every full sliding window of ``TRIGGER_BYTES`` bytes in the buffer."""
    octets = texts.octets()
    n_windows = max(len(texts.data) - TRIGGER_BYTES + 1, 0)
    return (
        octets[:n_windows] * MIX_MULTIPLIERS[0]
        + octets[8 : n_windows + 8] * MIX_MULTIPLIERS[1]
        + GOLDEN_RATIO_64
    )


class Phrases(NamedTuple):
    """Phrase byte spans, flagged if they start (``opened``) or end (``closed``) with a trigger.

    Only a text's first and last phrase can lack a trigger. ``offsets`` gives each text's range of
    phrases.
    """

    starts: np.ndarray
    ends: np.ndarray
    opened: np.ndarray
    closed: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer) -> Phrases:
        """Parse each text into phrases."""
        candidates = np.flatnonzero(
            rolling_hashes(texts) < (1 << 64) // BYTES_PER_TRIGGER
        )
        triggers = candidates[
            candidates + TRIGGER_BYTES <= _get_text_end_offsets(texts, candidates)
        ]
        starts = np.sort(
            np.append(triggers, texts.offsets[:-1][np.diff(texts.offsets) > 0])
        )
        starts = starts[run_start_mask(starts)]
        next_starts = np.append(starts, len(texts.data))[1:]
        has_end_trigger = next_starts < _get_text_end_offsets(texts, starts)
        has_start_trigger = np.zeros(len(starts), bool)
        has_start_trigger[np.searchsorted(starts, triggers)] = True
        offsets = np.searchsorted(starts, texts.offsets)
        return cls(
            starts,
            next_starts + TRIGGER_BYTES * has_end_trigger,
            has_start_trigger,
            has_end_trigger,
            offsets,
        )


def suffix_order(texts: TextBuffer, positions: np.ndarray) -> np.ndarray:
    """Return the permutation that sorts ``positions`` by their suffixes within their own texts."""
    phrases = Phrases.of(texts)
    encoded = texts.cut(phrases.starts, phrases.ends).to_arrow().dictionary_encode()
    dictionary = TextBuffer.of(encoded.dictionary)
    entry_offsets = dictionary.offsets[encoded.indices.to_numpy()]

    dictionary_ranks = suffix_ranks(*dictionary)
    parse_ranks = suffix_ranks(dictionary_ranks[entry_offsets], phrases.offsets)
    next_parse_ranks = np.where(phrases.closed, np.roll(parse_ranks, -1) + 1, 0)

    phrase_indices = np.searchsorted(phrases.starts, positions, "right") - 1
    phrase_suffix_ranks = dictionary_ranks[
        (entry_offsets - phrases.starts)[phrase_indices] + positions
    ]
    return np.argsort(
        phrase_suffix_ranks * (len(parse_ranks) + 1) + next_parse_ranks[phrase_indices]
    )


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the inverse suffix array: the number of smaller suffixes for each suffix of each row.

    Uses prefix doubling, re-sorting only the suffixes that are still tied in each pass.
    """
    n = len(symbols)
    remaining = remaining_in_row(offsets)
    bits_per_symbol = (int(symbols.max(initial=0)) + 1).bit_length()
    depth = 63 // bits_per_symbol
    padded = np.append(symbols.astype(np.int64) + 1, np.zeros(depth, np.int64))
    keys = np.zeros(n, np.int64)
    for step in range(depth):
        keys <<= bits_per_symbol
        keys |= padded[step : step + n]
    bits_past_row_end = np.maximum(depth - remaining, 0) * bits_per_symbol
    keys = keys >> bits_past_row_end << bits_past_row_end

    ranks = np.zeros(n + 1, np.int64)
    tied = np.arange(n)
    while len(tied):
        order = np.argsort(keys)
        indices = np.arange(len(tied))
        tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        prev_ranks = ranks[tied]
        prev_run_starts = np.maximum.accumulate(indices * run_start_mask(prev_ranks))
        ranks[tied] = (
            prev_ranks + np.maximum.accumulate(indices * is_run_start) - prev_run_starts
        )
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        tied = tied[remaining[tied] >= depth]
        keys = ranks[tied] * (n + 1) + (ranks[tied + depth] + 1) * (
            remaining[tied] > depth
        )
        depth *= 2
    return ranks[:n]


def _get_text_end_offsets(texts: TextBuffer, positions: np.ndarray) -> np.ndarray:
    return texts.offsets[np.searchsorted(texts.offsets, positions, "right")]
