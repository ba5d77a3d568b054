"""Read and write CSV files.

:func:`scan_csv` is the fast path for trusted files that share a header.
:func:`read_raw_records` reads arbitrary files as raw records for validated ingestion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxscreen.functions.csv_text import (
    closes_quoted_field,
    null_if_missing,
    opens_quoted_field,
)
from rxscreen.functions.keys import quoted
from rxscreen.operators.joins import join_lookup
from rxscreen.operators.ordering import add_row_numbers, add_running_totals
from rxscreen.runtime import materialize
from rxscreen.sources.layouts import Layout

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write new CSV files with a header. Nulls become empty fields; empty strings are quoted."""
    df.write.csv(path, **_CSV_OPTIONS)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back exactly the rows that :func:`write_csv` wrote."""
    # A non-default nullValue lets the reader distinguish empty fields from quoted empty strings.
    return spark.read.csv(
        path, schema, multiLine=True, nullValue="\0", mode="FAILFAST", **_CSV_OPTIONS
    )


def scan_csv(
    spark: SparkSession, path: str, layout: Layout, multi_line: bool = False
) -> DataFrame:
    """Read with Spark's built-in CSV reader, selecting and casting layout columns by header name.

    ``multi_line`` allows quoted line breaks, but limits parallelism to one task per file.
    """
    raw_df = spark.read.csv(
        path, multiLine=multi_line, enforceSchema=False, **_CSV_OPTIONS
    )
    cleaned_cols = (
        null_if_missing(F.col(quoted(name))).alias(name) for name in raw_df.columns
    )
    return layout.conform(raw_df.select(*cleaned_cols))


def read_raw_records(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read raw CSV records from ``path``, with ``record_no`` increasing in file and line order.

    Files are read line by line, so even a single large file with quoted line breaks is split
    across tasks. Only the lines of multi-line records are regrouped. Record boundaries depend
    solely on quoting, with no limit on the number of lines per record.
    """
    lines, headers = _read_numbered_lines(spark, path)
    records = _merge_multiline_records(lines).withColumn(
        "text", _strip_carriage_return("text")
    )
    return (
        join_lookup(records, headers, ["file_name"], "inner", costly_facts=True)
        .filter("line_no > header_line_no AND text != ''")
        .select(
            F.col("line_no").alias("record_no"),
            F.lit(feed).alias("feed"),
            "file_name",
            "header_text",
            F.col("text").alias("record_text"),
        )
    )


def _strip_carriage_return(col_name: str) -> Column:
    return F.expr(
        rf"IF(endswith({col_name}, '\r'), left({col_name}, length({col_name}) - 1), {col_name})"
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return all lines, numbered consecutively without sorting them, and each file's header."""
    block_keys = ["file_name", "block_start"]
    lines = materialize(
        spark.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block_start",
            "monotonically_increasing_id() AS id",
            "value AS text",
        )
    )
    block_sizes = lines.groupBy(*block_keys).agg(
        F.count("*").alias("n"), F.min("id").alias("first_id")
    )
    block_offsets = materialize(add_running_totals(block_sizes, block_keys, ["n"]))
    numbered_lines = join_lookup(
        lines, block_offsets, block_keys, "inner", unique_facts=True
    ).withColumn("line_no", F.expr("n_running - n + 1 + id - first_id"))
    headers = numbered_lines.filter("block_start = 0 AND id = first_id").select(
        "file_name",
        F.col("line_no").alias("header_line_no"),
        _strip_carriage_return("text").alias("header_text"),
    )
    return numbered_lines.select("file_name", "line_no", "text"), headers


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each multi-line record into a single row that keeps its first line number.

    A multi-line record spans from a line that opens a quoted field to the next line with an
    unpaired quote, if that line closes the field. An unclosed quote invalidates only its own line.
    """
    text = F.col("text")
    quote_flags = lines.filter(text.contains('"')).select(
        "file_name",
        "line_no",
        opens_quoted_field(text).alias("opens"),
        closes_quoted_field(text).alias("closes"),
    )
    boundaries = materialize(quote_flags.filter("opens OR closes"))
    has_opening_quote, has_ambiguous_quote = boundaries.selectExpr(
        "any(opens)", "any(opens AND closes)"
    ).first()
    if not has_opening_quote:
        return lines

    boundaries = add_row_numbers(boundaries, ["line_no"])
    starts = boundaries.filter("opens").selectExpr(
        "file_name", "position AS mark", "line_no AS first"
    )
    ends = boundaries.filter("closes").selectExpr(
        "file_name", "position - 1 AS mark", "line_no AS last"
    )
    spans = starts.join(ends, ["file_name", "mark"])
    if has_ambiguous_quote:
        # Some lines, such as a lone quote, can either open or close a field. Spans chained by
        # such lines alternate between records and the gaps between them, so keep every other one.
        spans = add_row_numbers(spans, ["mark"]).withColumn(
            "chain", F.expr("mark - position")
        )
        chain_starts = spans.groupBy("chain").agg(F.min("mark").alias("head"))
        spans = join_lookup(spans, chain_starts, ["chain"]).filter(
            "(mark - head) % 2 = 0"
        )

    line_to_record = spans.selectExpr(
        "explode(sequence(first, last)) AS line_no", "first AS record_no"
    )
    lines = join_lookup(lines, line_to_record, ["line_no"], unique_facts=True)
    merged_records = (
        lines.filter("record_no IS NOT NULL")
        .groupBy("file_name", "record_no")
        .agg(
            F.expr(
                r"array_join(sort_array(collect_list(struct(line_no, text))).text, '\n')"
            )
        )
    )
    return lines.filter("record_no IS NULL").drop("record_no").union(merged_records)
