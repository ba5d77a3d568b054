"""Helpers for building small test corpora. All texts are synthetic, mostly random syllables."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "é", "vor", "ni", "Da", "ul", "pe")

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00",
    "ÀB\xa0c D",
    "🙂 日本語 ß",
    "12 34 ?!",
)

# Column names the operators use internally, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "_fields",
    "_salt",
    "_row",
    "_digest",
    "_n_copies",
    "n",
    "start",
    "key",
    "a.b c",
)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, as a reference tokenizer."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_TO_LOWER) if lower else text
    )


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Build a documents DataFrame. IDs count from 0 by default; extra columns are strings."""
    doc_ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    string_columns = {
        name: pa.array(v, pa.string()) for name, v in {"text": texts, **columns}.items()
    }
    return spark.createDataFrame(pa.table({"doc_id": doc_ids, **string_columns}))


def add_conflicting_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that may collide with an operator's internal ones, each set to ``mine``."""
    return docs.select(
        "*",
        *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES + extra_names),
    )


def records(df: DataFrame, *order: str) -> list[dict]:
    """Collect all rows as dicts, sorted by the given columns (``doc_id`` by default)."""
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in order or ["doc_id"]])
        .to_pylist()
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet test table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def passes_clashes_through(row: dict) -> bool:
    """Return whether the default columns from :func:`add_conflicting_columns` are unchanged."""
    return all(row[name] == "mine" for name in CONFLICTING_COLUMN_NAMES)
