"""SentencePiece encoding and decoding, with a max-plus parallel scan for large documents.

A regular document is encoded with a single Viterbi search, without a shuffle. A large document is
split into fixed-length chunks, ignoring word boundaries, which are distributed across the cluster:

1. Compute each chunk's *transfer matrix*: the best score from each entry state to each exit state.
   A path's *state* at a chunk boundary is the piece covering the preceding character, plus how far
   that piece extends past the boundary.
2. Multiply each document's matrices in a pairwise tree reduction, as the max-plus product is
   associative. Backtracking down the tree gives the best path's state at every boundary.
3. Encode each chunk independently between its two states, and concatenate the token ids in order.

The result is identical to unchunked encoding, even for a text that is a single unbroken word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxscreen.functions.keys import unique_column_name
from rxscreen.llm.arrays import to_struct_array, bounded_slices, lengths_to_offsets
from rxscreen.llm.frames import (
    add_text_columns,
    materialize_and_clean_up,
    sanitize_text,
)
from rxscreen.llm.piece_codec import SentencePieceCodec
from rxscreen.llm.piece_lattice import START, Lattice
from rxscreen.llm.texts import to_code_points, split_batches, iter_text_slices
from rxscreen.operators.joins import Lookup, join_lookup
from rxscreen.runtime import materialize

LARGE_DOCUMENT_BYTES = 1 << 15
CHUNK_CHARACTERS = 1 << 12
# Duplicate words are encoded only once per batch of this size.
BATCH_BYTES = 1 << 22
# Unicode noncharacter used as a placeholder for omitted text, so that no piece spans the gap.
GAP_MARKER = "\U0010ffff"

# (piece id, number of the piece's characters that extend past the chunk boundary)
State = tuple[int, int]
# Sparse matrix: (entry state, exit state) -> (best score, backpointer to the intermediate state).
TransferMatrix = dict[tuple[State, State], tuple[float, State | None]]

ENCODING_SCHEMA = "token_ids array<int>, round_trip boolean"
CHUNK_SCHEMA = "digest string, chunk int, before string, text string, after string"
CELLS_SCHEMA = "cells array<struct<entry: array<int>, exit: array<int>, score: double>>"


def encode_documents(
    docs: DataFrame,
    codec: SentencePieceCodec,
    giant_bytes: int = LARGE_DOCUMENT_BYTES,
    chunk_characters: int = CHUNK_CHARACTERS,
) -> DataFrame:
    """Add ``token_ids`` for each full text, and ``round_trip``: whether they decode back to it.

    No BOS or EOS tokens are added. The ids are null for a null text and empty for an empty text.
    Special token names are encoded as plain text. No id column is required, and duplicate rows are
    preserved. Texts larger than ``giant_bytes`` use the parallel scan; neither ``giant_bytes`` nor
    ``chunk_characters`` affects the result.
    See :mod:`rxscreen.llm` for the handling of empty tables and other columns.
    """
    if chunk_characters < codec.lattice.max_length:
        raise ValueError("A chunk must not be shorter than the longest piece")
    is_large = F.coalesce(F.octet_length("text") > giant_bytes, F.lit(False))
    digest = F.sha2(sanitize_text(), 256)
    join_key = unique_column_name(docs, "_digest")
    docs = docs.drop("token_ids", "round_trip")

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        # Decode here, as a separate step would occupy a second Python worker for every task.
        ids = codec.encode(codec.normalize(texts))
        round_trip = pc.equal(codec.decode(ids), texts.cast(pa.binary()))
        return to_struct_array(token_ids=ids, round_trip=round_trip)

    def encode_large_texts() -> DataFrame:
        distinct_texts = (
            docs.filter(is_large)
            .select(digest.alias("digest"), sanitize_text())
            .distinct()
        )
        decoded = decode_documents(
            _encode_in_chunks(distinct_texts, codec, chunk_characters), codec
        )
        round_trip = F.sha2("decoded_text", 256) == F.col("digest")
        return decoded.select(
            F.col("digest").alias(join_key), "token_ids", round_trip.alias("round_trip")
        )

    token_lookup = Lookup(
        materialize_and_clean_up(docs.sparkSession, encode_large_texts), fits=False
    )
    large_docs = join_lookup(
        docs.filter(is_large).withColumn(join_key, digest), token_lookup, [join_key]
    ).drop(join_key)
    regular_docs = add_text_columns(
        docs.filter(~is_large), encode_batch, ENCODING_SCHEMA, BATCH_BYTES
    )
    ids = F.when(F.col("text").isNotNull(), F.col("token_ids"))
    return regular_docs.withColumn("token_ids", ids).union(large_docs)


def decode_documents(encoded: DataFrame, codec: SentencePieceCodec) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded_text`` column, which is null where ``token_ids`` is.

    Control pieces produce no output. Null or out-of-vocabulary ids decode to the unknown piece, and
    invalid UTF-8 bytes to U+FFFD. Decoding restores the text up to the model's normalization,
    except that U+2581, the SentencePiece whitespace marker, is decoded as a space.
    """

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            offsets = lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            yield from (
                codec.decode(id_lists[rows])
                for rows in bounded_slices(offsets, 1 << 18)
            )

    text = F.make_valid_utf8(decode("token_ids").cast("string"))
    return encoded.withColumn(
        "decoded_text", F.when(F.col("token_ids").isNotNull(), text)
    )


def max_plus_product(first: TransferMatrix, second: TransferMatrix) -> TransferMatrix:
    """Combine the transfer matrices of two adjacent text spans using the max-plus product."""
    transitions, product = defaultdict(list), {}
    for (middle, exit_), (score, _) in second.items():
        transitions[middle].append((exit_, score))
    for (entry, middle), (score, _) in first.items():
        for exit_, next_score in transitions[middle]:
            if score + next_score > product.get((entry, exit_), (-np.inf,))[0]:
                product[entry, exit_] = (score + next_score, middle)
    return product


def find_boundary_states(matrices: list[TransferMatrix]) -> list[tuple[State, State]]:
    """Return each chunk's entry and exit state on the best path through all chunks."""
    if len(matrices) == 1:
        return [max(matrices[0], key=lambda state_pair: matrices[0][state_pair][0])]
    products = [max_plus_product(*pair) for pair in zip(matrices[::2], matrices[1::2])]
    parent_states = find_boundary_states(products + matrices[2 * len(products) :])
    states = []
    for (entry, exit_), product in zip(parent_states, products):
        middle = product[entry, exit_][1]
        states += [(entry, middle), (middle, exit_)]
    return states + parent_states[len(products) :]


def _encode_in_chunks(
    texts: DataFrame, codec: SentencePieceCodec, chunk_characters: int
) -> DataFrame:
    """Return ``digest`` and ``token_ids`` for each text. Each group holds at most one document."""
    overlap = codec.lattice.max_length

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            documents = zip(
                batch["digest"].to_pylist(), codec.normalize(batch["text"]).to_pylist()
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "digest": digest,
                        "chunk": np.int32(start // chunk_characters),
                        "before": text[max(start - overlap, 0) : start],
                        "text": text[start : start + chunk_characters],
                        "after": text[
                            start
                            + chunk_characters : start
                            + chunk_characters
                            + overlap
                        ],
                    }
                    for digest, text in documents
                    for start in range(0, max(len(text), 1), chunk_characters)
                ]
            )

    def add_transfer_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield batch.append_column("cells", _compute_transfer_matrices(codec, batch))

    def resolve_boundary_states(document: pa.Table) -> pa.Table:
        document = document.sort_by("chunk")
        matrices = [
            {(tuple(c["entry"]), tuple(c["exit"])): (c["score"], None) for c in cells}
            for cells in document["cells"].to_pylist()
        ]
        skip, overhang = np.array(find_boundary_states(matrices), np.int32)[:, :, 1].T
        columns = [document["digest"], document["chunk"], skip, overhang]
        return pa.table(columns, names=["digest", "chunk", "skip", "overhang"])

    chunks = texts.mapInArrow(split_into_chunks, CHUNK_SCHEMA).repartition(
        "digest", "chunk"
    )
    chunks = materialize(
        chunks.mapInArrow(add_transfer_matrices, f"{CHUNK_SCHEMA}, {CELLS_SCHEMA}")
    )
    states = chunks.select("digest", "chunk", "cells").groupBy("digest")
    states = states.applyInArrow(
        resolve_boundary_states, "digest string, chunk int, skip int, overhang int"
    )
    aligned_chunks = chunks.join(states, ["digest", "chunk"]).selectExpr(
        "digest",
        "chunk",
        "substring(concat(text, left(after, overhang)), skip + 1) AS text",
    )
    encoded_chunks = add_text_columns(
        aligned_chunks,
        lambda texts: to_struct_array(ids=codec.encode(texts)),
        "ids array<int>",
        BATCH_BYTES,
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
    return encoded_chunks.groupBy("digest").agg(
        F.flatten(sorted_chunks["ids"]).alias("token_ids")
    )


def _compute_transfer_matrices(
    codec: SentencePieceCodec, chunks: pa.RecordBatch
) -> pa.Array:
    """Compute the finite cells of each chunk's transfer matrix, with one forward pass per entry state.

    All paths coincide between a chunk's first and last word. That part would add the same score to
    every cell, so it is omitted. Identical passes, as in a long run of one character, are
    deduplicated.
    """
    lattice = codec.lattice
    chunks_by_pass = defaultdict(list)
    words, word_offsets = codec.words(chunks["text"])
    before, texts, after = (
        chunks[name].to_pylist() for name in ("before", "text", "after")
    )
    boundary_texts = [
        b + (t + a)[: lattice.max_length] for b, t, a in zip(before, texts, after)
    ]
    code_points, offsets = to_code_points(pa.array(boundary_texts))
    matches = lattice.matches(code_points, offsets)
    for chunk_index, text in enumerate(texts):
        first, end = word_offsets[chunk_index : chunk_index + 2]
        reduced_text = text
        if end - first > 2:
            reduced_text = GAP_MARKER.join(
                words[i].as_py().decode() for i in (first, end - 1)
            )
        n_before = len(before[chunk_index])
        prefix_matches = matches[offsets[chunk_index] : offsets[chunk_index] + n_before]
        overhangs = np.arange(-n_before, 0)[:, None] + np.arange(
            1, lattice.max_length + 1
        )
        reaches_boundary = (prefix_matches >= 0) & (overhangs >= 0)
        for piece, skip in (
            zip(prefix_matches[reaches_boundary], overhangs[reaches_boundary])
            if n_before
            else [(START, 0)]
        ):
            chunks_by_pass[
                piece,
                skip,
                len(reduced_text) - skip,
                (reduced_text + after[chunk_index])[skip:],
            ].append(chunk_index)

    passes = list(chunks_by_pass)
    cells = [[] for _ in texts]
    for batch_slice in iter_text_slices(pa.array([suffix for *_, suffix in passes])):
        for pass_key, row in zip(
            passes[batch_slice], _iter_matrix_rows(lattice, passes[batch_slice])
        ):
            for chunk_index in chunks_by_pass[pass_key]:
                cells[chunk_index] += row
    state_type = pa.list_(pa.int32())
    cell_type = pa.struct(
        {"entry": state_type, "exit": state_type, "score": pa.float64()}
    )
    return pa.array(cells, pa.list_(cell_type))


def _iter_matrix_rows(
    lattice: Lattice, passes: list[tuple[int, int, int, str]]
) -> Iterator[list]:
    """Yield one matrix row per pass, given as (piece, skip, distance to chunk end, remaining text)."""
    pieces, _, distances, suffixes = zip(*passes)
    code_points, offsets = to_code_points(pa.array(suffixes))
    best_scores, last_pieces = lattice.forward(
        code_points, offsets, np.array(pieces, np.int64), np.array(distances)
    )
    for (piece, skip, distance, _), start, end in zip(passes, offsets, offsets[1:]):
        if distance == 0:
            yield [([piece, skip], [piece, 0], 0.0)]
        else:
            exits = enumerate(range(start + distance - 1, end))
            yield [
                ([piece, skip], [last_pieces[pos], overhang], best_scores[pos])
                for overhang, pos in exits
                if last_pieces[pos] >= 0
            ]
