"""Lattice of all segmentations of a text into the pieces of a SentencePiece vocabulary.

Encoding is a Viterbi search for the best path. Under a unigram model, any piece may follow any
other and the best path has the highest total score. BPE is usually run as a sequence of merges
instead, but its result is the unique path on which every adjacent pair of pieces is unchanged when
re-encoded in isolation (Berglund and van der Merwe, 2023). Giving all other transitions a weight of
minus infinity therefore makes the same max-plus recursion return exactly the BPE ids.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from rxscreen.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, remaining_in_row

# Sentinels for a path's last piece: no path reaches this position, or the path is still empty.
UNREACHED, START = -2, -1
NO_MERGE = np.iinfo(np.int32).max
CODE_BITS, MEMO_BITS = 21, 20


class Lattice:
    """Segmentation lattice for a vocabulary.

    ``pieces`` holds None for ids that never match text. Out-of-vocabulary characters map to
    ``unknown_id``.
    """

    def __init__(
        self,
        pieces: Sequence[str | None],
        scores: Sequence[float],
        unknown_id: int,
        merges: bool,
    ):
        self.unknown = unknown_id
        self.merges = merges
        self.scores = np.array(scores, float)
        self.lengths = np.array([len(piece or "?") for piece in pieces])
        self.max_length = int(self.lengths.max())
        piece_to_id = {
            piece: piece_id for piece_id, piece in enumerate(pieces) if piece
        }
        if merges:
            piece_to_id = self._record_merges(piece_to_id)

        # Build a trie in which each node's id is the index of its incoming transition.
        prefixes = sorted(
            {piece[:end] for piece in piece_to_id for end in range(1, len(piece) + 1)}
        )
        nodes = {"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [nodes[p[:-1]] << CODE_BITS | ord(p[-1]) for p in prefixes]
        )
        self._node_pieces = np.array(
            [piece_to_id.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self._memo = None

    def matches(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a matrix where ``[i, n]`` is the piece of length ``n + 1`` at ``i``, or -1."""
        piece_ids = np.full((len(code_points), self.max_length), -1, np.int32)
        remaining = remaining_in_row(offsets)
        positions = np.arange(len(code_points))
        nodes = np.full(len(code_points), -1)
        for n in range(self.max_length):
            nodes = self._steps.get_indexer(
                nodes << CODE_BITS | code_points[positions + n]
            )
            positions = positions[nodes >= 0]
            nodes = nodes[nodes >= 0]
            piece_ids[positions, n] = self._node_pieces[nodes]
            has_more = remaining[positions] > n + 1
            positions = positions[has_more]
            nodes = nodes[has_more]
        piece_ids[piece_ids[:, 0] < 0, 0] = self.unknown
        return piece_ids

    def forward(
        self,
        code_points: np.ndarray,
        offsets: np.ndarray,
        initial_pieces: np.ndarray,
        limits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and last piece of the best path ending at each character of each row.

        A row's paths continue from its entry in ``initial_pieces`` and use only pieces that start
        within its first ``limits`` characters. The Viterbi forward pass is vectorized across rows
        and advances one character at a time.
        """
        matches = self.matches(code_points, offsets)
        best_scores = np.full(len(code_points), -np.inf)
        last_pieces = np.full(len(code_points), UNREACHED)
        rows = np.argsort(-limits, kind="stable")
        n_active = np.searchsorted(-limits[rows], -np.arange(limits.max(initial=0)))
        starts = offsets[rows]
        for step, n in enumerate(n_active.tolist()):
            positions = starts[:n] + step
            prev_pieces = last_pieces[positions - 1]
            prev_scores = best_scores[positions - 1]
            if step == 0:
                prev_pieces = initial_pieces[rows[:n]]
                prev_scores = np.zeros(n)
            candidates = matches.take(positions, axis=0)
            candidates[prev_pieces == UNREACHED] = -1
            edges = np.flatnonzero(candidates >= 0)
            edge_rows = edges // self.max_length
            pieces = candidates.ravel()[edges]
            ends = positions[edge_rows] + self.lengths[pieces] - 1
            scores = prev_scores[edge_rows] + self.scores[pieces]
            improved = np.flatnonzero(
                (scores > best_scores[ends])
                & self.may_follow(prev_pieces[edge_rows], pieces)
            )
            best_scores[ends[improved]], last_pieces[ends[improved]] = (
                scores[improved],
                pieces[improved],
            )
        return best_scores, last_pieces

    def best_paths(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pieces on each row's best path and the position of their last characters."""
        lengths = np.diff(offsets)
        _, last_pieces = self.forward(
            code_points, offsets, np.full(len(lengths), START), lengths
        )
        on_path = np.zeros(len(code_points), bool)
        positions = offsets[1:] - 1
        starts = offsets[:-1]
        while (in_bounds := positions >= starts).any():
            positions = positions[in_bounds]
            starts = starts[in_bounds]
            on_path[positions] = True
            positions = positions - self.lengths[last_pieces[positions]]
        ends = np.flatnonzero(on_path)
        return last_pieces[ends], ends

    def may_follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return whether each ``first`` to ``second`` transition is valid, caching recent pairs."""
        allowed = np.ones(len(first), bool)
        if self.merges:
            if self._memo is None:
                self._memo = np.full(1 << MEMO_BITS, -1)
            pair_keys = (
                np.where(first == START, self.unknown, first) * len(self.lengths)
                + second
            )
            slots = (
                pair_keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - MEMO_BITS)
            ).view(np.int64)
            cached = self._memo[slots]
            allowed = cached & 1 == 1
            misses = np.flatnonzero(cached >> 1 != pair_keys)
            if len(misses):
                inverse, unique_keys = pd.factorize(pair_keys[misses])
                allowed[misses] = self._stay_apart(
                    *np.divmod(unique_keys, len(self.lengths))
                )[inverse]
                self._memo[slots[misses]] = pair_keys[misses] << 1 | allowed[misses]
        return allowed

    def _stay_apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in order; return True where no merge spans their boundary."""
        is_valid = np.ones(len(first), bool)
        pending = np.arange(len(first))
        stage_a = self._first_stage[first]
        stage_b = self._first_stage[second]
        while len(pending):
            boundary_key = (
                self._right_edge[stage_a].astype(np.int64) * len(self.lengths)
                + self._left_edge[stage_b]
            )
            boundary_rank = self._pair_ranks[self._pairs.get_indexer(boundary_key)]
            rank_a = self._next_rank[stage_a]
            rank_b = self._next_rank[stage_b]
            # Rank ties are broken in favour of the leftmost merge.
            crosses_boundary = (boundary_rank < rank_a) & (boundary_rank <= rank_b)
            is_valid[pending[crosses_boundary]] = False
            active = np.flatnonzero(
                ~crosses_boundary & (np.minimum(rank_a, rank_b) < NO_MERGE)
            )
            stage_a = (stage_a + (rank_a <= rank_b))[active]
            stage_b = (stage_b + (rank_a > rank_b))[active]
            pending = pending[active]
        return is_valid

    def _record_merges(self, piece_to_id: dict[str, int]) -> dict[str, int]:
        """Record each piece's BPE merge sequence and return the pieces reachable by merging.

        For each merge stage of a piece, the tables hold its leftmost and rightmost symbols and the
        rank of its next merge.
        """
        vocab_size = len(self.lengths)
        ranks = np.unique(-self.scores, return_inverse=True)[1].tolist()
        piece_to_rank = {
            piece: ranks[piece_id] for piece, piece_id in piece_to_id.items()
        }
        self._first_stage = lengths_to_offsets(self.lengths)
        stages = np.full(
            (self.lengths.sum(), 3), (self.unknown, self.unknown, NO_MERGE), np.int32
        )
        reachable, pair_ranks = {}, {}
        for piece, piece_id in piece_to_id.items():
            for split in range(1, len(piece)):
                if piece[:split] in piece_to_id and piece[split:] in piece_to_id:
                    pair_ranks[
                        piece_to_id[piece[:split]] * vocab_size
                        + piece_to_id[piece[split:]]
                    ] = ranks[piece_id]
            symbols = list(piece)
            for stage in range(*self._first_stage[piece_id : piece_id + 2]):
                candidate_ranks = [
                    piece_to_rank.get(a + b, NO_MERGE)
                    for a, b in zip(symbols, symbols[1:])
                ]
                rank = min(candidate_ranks, default=NO_MERGE)
                outer_ids = (
                    piece_to_id.get(symbols[side], self.unknown) for side in (0, -1)
                )
                stages[stage] = (*outer_ids, rank)
                if rank == NO_MERGE:
                    break
                index = candidate_ranks.index(rank)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            if len(symbols) == 1:
                reachable[piece] = piece_id
        self._left_edge, self._right_edge, self._next_rank = stages.T.copy()
        self._pairs, self._pair_ranks = pd.Index(list(pair_ranks)), np.array(
            [*pair_ranks.values(), NO_MERGE]
        )
        return reachable
