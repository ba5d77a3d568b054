"""Whole-document log-likelihood under a gated recurrent language model with an open vocabulary.

A text is tokenized into words, with ASCII letters lowercased, followed by one end token. The most
frequent tokens have their own network symbols. Any other token is predicted in two steps: the
network predicts the symbol of its suffix bucket (``ending``), and the token's count determines its
probability within that bucket. Each bucket reserves a pseudocount of 0.5 for unseen words.

Token counts cover all training text and are stored in a DataFrame. Only a bounded vocabulary of
the most frequent tokens is serialized into task closures; the rest are looked up with a join. The
network is also trained on all training text: in each pass, every task trains a local copy on its
partition, and the copies are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxscreen.llm.arrays import to_list_array, to_struct_array, row_sums
from rxscreen.llm.frames import (
    add_text_columns,
    materialize_and_clean_up,
    sum_over_partitions,
    sanitize_text,
)
from rxscreen.llm.gru import GRUNetwork
from rxscreen.llm.learning import Adam
from rxscreen.llm.texts import TextBuffer, WordSpans, split_batches, iter_text_slices
from rxscreen.operators.joins import join_lookup
from rxscreen.runtime import materialize

# The end token is the empty string, so it cannot collide with a word.
END_TOKEN = b""
SMOOTHING = 0.5
N_ENDINGS, ENDING_BYTES = 512, 3

# These limits cap the vocabulary serialized into task closures at 20 MB (typically 5 MB).
MAX_LISTED_TOKENS, MAX_LISTED_BYTES = 1 << 18, 64
BATCH_BYTES = 1 << 24

TOKEN_STATS_SCHEMA = "n_tokens long, n_known long, log_count double, per_count double, rare array<binary>"


class LanguageModelConfig(NamedTuple):
    """Network size and training hyperparameters.

    Training runs for one epoch, split into ``n_passes`` shards, and averages weights after each.
    """

    n_words: int = 1536
    n_classes: int = 32
    n_hidden: int = 16
    n_passes: int = 4
    learning_rate: float = 0.03
    max_listed: int = MAX_LISTED_TOKENS
    seed: int = 0


class Vocabulary(NamedTuple):
    """The most frequent ``tokens`` and their ``counts``; the first ``n_words`` get own symbols.

    ``symbols`` holds the network symbol id of each of those tokens, then of each suffix bucket.
    ``masses`` holds the total smoothed count of the tokens mapped to each symbol id.
    """

    tokens: pa.Array
    counts: np.ndarray
    n_words: int
    symbols: np.ndarray
    masses: np.ndarray

    def look_up(self, tokens: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's vocabulary index (the vocabulary size if absent) and symbol id."""
        vocab_idx = (
            pc.index_in(tokens.spellings, self.tokens)
            .fill_null(len(self.tokens))
            .to_numpy()
        )
        symbol_idx = np.where(
            vocab_idx < self.n_words, vocab_idx, self.n_words + tokens.endings
        )
        return vocab_idx, self.symbols[symbol_idx]


class LanguageModel(NamedTuple):
    """A fitted language model.

    ``counts`` holds every training ``token`` and its count ``n``. ``n_tokens`` is the total token
    count and ``n_types`` is the number of distinct tokens.
    """

    counts: DataFrame
    n_tokens: int
    n_types: int
    lexicon: Vocabulary
    network: GRUNetwork


class TokenBatch(NamedTuple):
    """The tokens in a batch of texts, with their suffix bucket ids and per-text offsets."""

    spellings: pa.ChunkedArray
    endings: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TokenBatch:
        """Tokenize a text column, which must have at least one row."""
        token_chunks = []
        suffix_chunks = []
        lengths = [[0]]
        for rows in iter_text_slices(column):
            words = WordSpans.of(TextBuffer.of(column[rows]).lowered())
            packed = TextBuffer.of(words.to_arrow())
            text_ends = words.offsets[1:]
            token_offsets = np.insert(
                packed.offsets, text_ends, packed.offsets[text_ends]
            )
            token_chunks.append(TextBuffer(packed.data, token_offsets).to_arrow())
            suffix_ids = (words.ending_hashes(ENDING_BYTES) & (N_ENDINGS - 1)).astype(
                np.int32
            )
            suffix_chunks.append(np.insert(suffix_ids, text_ends, 0))
            lengths.append(np.diff(words.offsets) + 1)
        offsets = np.cumsum(np.concatenate(lengths))
        return cls(
            pa.chunked_array(token_chunks), np.concatenate(suffix_chunks), offsets
        )


def fit_language_model(
    docs: DataFrame, settings: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Count tokens and train on the full text of every row. Empty input keeps initial weights."""
    texts_df = docs.select(sanitize_text())
    partial_counts_df = texts_df.mapInArrow(
        _count_tokens, "token binary, ending int, n long"
    )
    counts_df = materialize_and_clean_up(
        docs.sparkSession,
        lambda: partial_counts_df.groupBy("token", "ending").agg(F.sum("n").alias("n")),
    )
    suffix_stats = np.zeros((N_ENDINGS, 2), np.int64)
    for suffix_id, *stats in (
        counts_df.groupBy("ending").agg(F.sum("n"), F.count("*")).collect()
    ):
        suffix_stats[suffix_id] = stats
    vocab = _build_vocabulary(counts_df, suffix_stats @ [1, SMOOTHING], settings)
    network = GRUNetwork.untrained(
        vocab.masses,
        vocab.symbols[0],
        settings.n_hidden,
        settings.n_classes,
        settings.seed,
    )
    # Shard by text hash: duplicates share a shard, no id is needed, and retries are deterministic.
    shard = F.pmod(F.xxhash64("text"), F.lit(settings.n_passes))
    for pass_idx in range(settings.n_passes):
        learning_rate = settings.learning_rate / (1 + pass_idx) ** 2
        network = _train(
            docs.filter(shard == pass_idx).select(sanitize_text()),
            vocab,
            network,
            learning_rate,
        )
    return LanguageModel(counts_df, *suffix_stats.sum(axis=0).tolist(), vocab, network)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per input row, with its ``doc_id`` (which may be null or duplicated) and:

    - ``n_tokens``, and ``n_known``: the number of those tokens seen in training
    - ``score``: the log10 probability of the whole text, and ``perplexity`` per token
    - ``base_score``: the log10 probability under the smoothed unigram baseline

    A null, empty or blank text consists of only the end token. Identical texts get equal scores,
    up to single-precision rounding in the network.
    See :mod:`rxscreen.llm` for the handling of long texts, empty tables and other columns.
    """
    vocab, network = model.lexicon, model.network
    # Log counts are relative to an unseen token, so unseen tokens contribute 0 and need no lookup.
    log_counts = np.append(np.log10(1 + vocab.counts / SMOOTHING), 0)
    is_known = np.append(vocab.counts > 0, False)
    log_masses = np.log10(vocab.masses)

    def compute_token_stats(texts: pa.Array) -> pa.StructArray:
        tokens = TokenBatch.of(texts)
        vocab_idx, symbols = vocab.look_up(tokens)
        oov_idx = np.flatnonzero(vocab_idx == len(vocab.tokens))
        symbol_log_probs = network.log_likelihoods(symbols, tokens.offsets) / math.log(
            10
        )
        rare_tokens = tokens.spellings.take(oov_idx).combine_chunks()
        return to_struct_array(
            n_tokens=np.diff(tokens.offsets),
            n_known=row_sums(is_known[vocab_idx], tokens.offsets),
            log_count=row_sums(log_counts[vocab_idx], tokens.offsets, float),
            per_count=symbol_log_probs
            - row_sums(log_masses[symbols], tokens.offsets, float),
            rare=to_list_array(rare_tokens, np.searchsorted(oov_idx, tokens.offsets)),
        )

    def build_document_stats() -> DataFrame:
        stats_df = add_text_columns(
            docs.select("doc_id", "text"),
            compute_token_stats,
            TOKEN_STATS_SCHEMA,
            BATCH_BYTES,
        ).drop("text")
        stats_df = materialize(
            stats_df.withColumn("row", F.monotonically_increasing_id())
        )
        rare_tokens_df = stats_df.select("row", F.explode("rare").alias("token"))
        rare_counts_df = join_lookup(
            rare_tokens_df, model.counts.select("token", "n"), ["token"], "inner"
        )
        log_rare = F.sum(F.log10(1 + F.col("n") / SMOOTHING))
        rare_stats_df = rare_counts_df.groupBy("row").agg(
            F.count("*").alias("n_rare"), log_rare.alias("log_rare")
        )
        return (
            stats_df.drop("rare")
            .join(rare_stats_df, "row", "left")
            .fillna(0, ["n_rare", "log_rare"])
        )

    n_tokens = F.col("n_tokens")
    log_count = (
        F.col("log_count") + F.col("log_rare") + n_tokens * math.log10(SMOOTHING)
    )
    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_types + 1))
    score = log_count + F.col("per_count")
    return materialize_and_clean_up(docs.sparkSession, build_document_stats).select(
        "doc_id",
        n_tokens,
        (F.col("n_known") + F.col("n_rare")).alias("n_known"),
        (log_count - n_tokens * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, BATCH_BYTES):
        tokens = TokenBatch.of(batch["text"])
        encoded = tokens.spellings.combine_chunks().dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        suffix_ids = np.zeros(len(encoded.dictionary), np.int32)
        suffix_ids[token_ids] = tokens.endings
        yield pa.record_batch(
            {
                "token": encoded.dictionary,
                "ending": suffix_ids,
                "n": np.bincount(token_ids),
            }
        )


def _get_most_frequent_tokens(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return the end token followed by fewer than ``limit`` words, in descending count order.

    The count cutoff comes from a histogram, because a plain top-k would make a single task merge
    ``limit`` rows from every partition.
    """
    short_tokens_df = counts_df.filter(F.length("token") <= MAX_LISTED_BYTES)
    is_end = F.col("token") == END_TOKEN
    count_bin = F.floor(8 * F.log2("n"))
    cutoff_bin = -1
    for bin_id, n_words in sorted(
        short_tokens_df.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (limit := limit - n_words) <= 0:
            cutoff_bin = bin_id
            break
    top_tokens = (
        short_tokens_df.filter(is_end | (count_bin > cutoff_bin))
        .withColumn("is_end", is_end)
        .toArrow()
    )
    sort_keys = [("is_end", "descending"), ("n", "descending"), ("token", "ascending")]
    return top_tokens.sort_by(sort_keys).drop_columns("is_end")


def _build_vocabulary(
    counts_df: DataFrame, suffix_masses: np.ndarray, settings: LanguageModelConfig
) -> Vocabulary:
    top_tokens = _get_most_frequent_tokens(counts_df, settings.max_listed)
    if len(top_tokens) == 0:
        top_tokens = pa.table({"token": [END_TOKEN], "ending": [0], "n": [0]})
    tokens, suffix_ids, frequencies = (column.combine_chunks() for column in top_tokens)
    frequencies = frequencies.to_numpy()
    n_words = min(settings.n_words, len(top_tokens))
    word_masses = frequencies[:n_words] + SMOOTHING
    residual_masses = suffix_masses - np.bincount(
        suffix_ids.to_numpy()[:n_words], word_masses, N_ENDINGS
    )
    masses = np.concatenate([word_masses, np.maximum(residual_masses, 0) + SMOOTHING])
    order = np.argsort(-masses, kind="stable")
    return Vocabulary(
        tokens, frequencies, n_words, order.argsort().astype(np.int32), masses[order]
    )


def _train(
    texts_df: DataFrame, vocab: Vocabulary, network: GRUNetwork, learning_rate: float
) -> GRUNetwork:
    """Train a local copy in each task and average the weight deltas, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        local_network = network._replace(weights=network.weights.copy())
        n_tokens = 0
        optimizer = Adam(local_network.weights)
        for batch in split_batches(batches, BATCH_BYTES):
            _, symbols = vocab.look_up(TokenBatch.of(batch["text"]))
            local_network.train(symbols, optimizer, learning_rate)
            n_tokens += len(symbols)
        return np.append(local_network.weights - network.weights, 1) * n_tokens

    sums = sum_over_partitions(texts_df, train_partition, len(network.weights) + 1)
    mean_delta = (sums[:-1] / max(sums[-1], 1)).astype(np.float32)
    return network._replace(weights=network.weights + mean_delta)
