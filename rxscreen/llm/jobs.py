"""Jobs that run the corpus operators with production settings on the tables in a data directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels``
(``doc_id``, ``quality``), ``embeddings`` (``vec_id``, ``embedding``), ``captures`` (``url``,
``fetched_at``) and ``url_entries`` (see :mod:`~rxscreen.llm.url_lists`); each job reads only the
tables it needs. Jobs that train a model hold out a fixed fold of the documents for evaluation and
flag it as ``held_out``. Given a ``model_dir``, they save the model there, or load the one saved by
an earlier run.
"""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxscreen.llm.language_id import (
    LanguageProfiles,
    fit_language_profiles,
    identify_languages,
)
from rxscreen.llm.language_model import (
    LanguageModel,
    fit_language_model,
    score_documents,
)
from rxscreen.llm.mixing import assign_cyclic_weights, plan_mix
from rxscreen.llm.near_duplicates import find_near_duplicate_groups
from rxscreen.llm.piece_codec import SentencePieceCodec
from rxscreen.llm.quality_network import (
    QualityNetwork,
    fit_quality_network,
    score_quality,
)
from rxscreen.llm.quality_rules import (
    NgramClassifier,
    apply_quality_rules,
    fit_ngram_classifier,
)
from rxscreen.llm.repeats import remove_repeated_substrings
from rxscreen.llm.saved_models import load_or_fit_model
from rxscreen.llm.sentence_pieces import encode_documents
from rxscreen.llm.top_k import quantize, top_k_search
from rxscreen.llm.url_lists import apply_url_lists, build_validity_intervals

PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Brute-force DuckDB reference query for nearest_embeddings.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id != c.vec_id
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def quality_verdicts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute quality metrics and flag the documents that pass the rules and n-gram classifier."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")

    def fit() -> NgramClassifier:
        return fit_ngram_classifier(docs, _read_quality_labels(spark, data_dir))

    evaluated_df = apply_quality_rules(
        docs, load_or_fit_model(spark, model_dir, NgramClassifier, fit)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for the removal of all duplicated 400-byte substrings."""
    cleaned_df = remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cleaned_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every document with a word-embedding network trained on two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, of=3)

    def fit() -> QualityNetwork:
        return fit_quality_network(
            docs, _read_quality_labels(spark, data_dir).filter(~is_held_out)
        )

    scored_df = score_quality(
        docs, load_or_fit_model(spark, model_dir, QualityNetwork, fit)
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every document with a recurrent language model trained on 80% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, of=5)
    fit = partial(fit_language_model, docs.filter(~is_held_out))
    model = load_or_fit_model(spark, model_dir, LanguageModel, fit)
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a 1.5-epoch data mix with source weights 3, 1, 2 and at most two epochs per source."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan_df = plan_mix(docs, assign_cyclic_weights(docs))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "n_copies", "source"
    )


def document_languages(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Identify the language of every document, using profiles trained on 80% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0, of=5)
    fit = partial(fit_language_profiles, docs.filter(~is_held_out))
    labelled_df = identify_languages(
        docs, load_or_fit_model(spark, model_dir, LanguageProfiles, fit)
    )
    n_spans = F.size("language_spans").alias("n_spans")
    return labelled_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def listed_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every capture against the blocklists and allowlists as of its fetch time."""
    intervals_df = build_validity_intervals(
        read_corpus_table(spark, data_dir, "url_entries")
    )
    return apply_url_lists(read_corpus_table(spark, data_dir, "captures"), intervals_df)


def piece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids, and check that they decode to its text."""
    return verified_tokens(read_corpus_table(spark, data_dir, "documents"), model_path)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.85."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.85
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth embedding."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select("vec_id", quantize("embedding").alias("vector"))
    return top_k_search(vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5)


def verified_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize documents and return ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip``.

    ``round_trip`` indicates whether the ids decode to the original text. The model defaults to
    ``PIECE_MODEL_FILE`` in the directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    codec = SentencePieceCodec.load(
        model_path or Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    encoded_df = encode_documents(docs.select("doc_id", "text"), codec)
    n_tokens = F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("long")
    return encoded_df.select(
        "doc_id", n_tokens.alias("n_tokens"), "token_ids", "round_trip"
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` from a data directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def _read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold
