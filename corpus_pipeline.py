"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the columns of ``documents``, including extra columns of any name.

The first stage drops null and empty texts; later stages treat them like any other text. The
second stage removes duplicate rows. Long texts are never truncated, and empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxscreen.llm.frames import apply_preserving_columns, materialize_and_clean_up
from rxscreen.llm.jobs import read_corpus_table, verified_tokens
from rxscreen.llm.language_id import fit_language_profiles, identify_languages
from rxscreen.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from rxscreen.llm.near_duplicates import drop_near_duplicates
from rxscreen.llm.repeats import remove_repeated_substrings

# Low enough to keep texts that mix two or three known languages.
MIN_LANGUAGE_SCORE = 0.3
# Prose of more than fifty words is rarely shorter than this.
MIN_PASSAGE_BYTES = 250


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus languages, such as those without letters.

    Language profiles are fitted on the documents with a non-null ``lang``. If there are none,
    every document is dropped.
    """
    profiles = fit_language_profiles(docs)
    is_confident = F.col("score") >= MIN_LANGUAGE_SCORE
    return apply_preserving_columns(
        docs, lambda df: identify_languages(df, profiles).filter(is_confident)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and drop documents that become blank as a result.

    ``n_chars`` is recomputed from the new text if the column exists.
    """

    def remove_passages(df: DataFrame) -> DataFrame:
        deduped_df = remove_repeated_substrings(df, MIN_PASSAGE_BYTES).withColumn(
            "text", F.col("kept_text")
        )
        return deduped_df.filter((F.size("removed") == 0) | F.col("text").rlike(r"\S"))

    docs = apply_preserving_columns(docs, remove_passages)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to their source weights. Copies keep their ``doc_id``."""
    plan = plan_mix(docs, assign_cyclic_weights(docs))
    return apply_preserving_columns(docs, lambda df: apply_mix(df, plan))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece token ids and whether they decode back to its text."""
    return verified_tokens(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_and_clean_up(spark, lambda: stage(spark, docs, sf_dir))
    return docs
