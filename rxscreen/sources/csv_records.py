"""Validate raw CSV records and parse them into typed rows, with a reason for each rejection.

A raw record has the columns ``record_no``, ``feed``, ``file_name``, ``header_text`` and
``record_text``. Records come from a landing table or from :mod:`rxscreen.sources.csv_files`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxscreen.functions.csv_text import (
    null_if_missing,
    parse_value,
    split_fields,
    unescape,
)
from rxscreen.operators.joins import join_lookup
from rxscreen.operators.prepare import union_all
from rxscreen.sources.layouts import CSV_FEEDS, Layout

VALIDATION_RESULT_COLUMNS = ("record_no", "feed", "file_name", "reason", "record_text")


def parse_records(records: DataFrame, layout: Layout) -> DataFrame:
    """Parse and validate the records of the layout's feed, using each source file's header.

    ``reason`` is null for valid records. Otherwise it is the first failed check, in the order
    ``missing_column``, ``bad_record``, ``bad_number``. Only rejected records keep ``record_text``.
    If the layout keeps undeclared columns, they are returned in the ``other_columns`` string map.
    """
    feed_records = records.filter(F.col("feed") == layout.name)
    with_headers = join_lookup(
        feed_records, _parse_headers(feed_records, layout), ["header_text"]
    )
    with_fields = with_headers.withColumn("fields", split_fields(F.col("record_text")))
    raw_exprs = {field: f"get(texts, {i})" for i, field in enumerate(layout.fields)}
    typed_df = with_fields.withColumn("texts", _get_fields_at("indexes")).withColumns(
        {
            field.name: parse_value(F.expr(raw_exprs[field]), field.data_type)
            for field in raw_exprs
        }
    )
    numeric_fields = [field for field in raw_exprs if field.data_type != "string"]
    parse_failed_expr = " OR ".join(
        f"({f.name} IS NULL AND {raw_exprs[f]} IS NOT NULL)" for f in numeric_fields
    )
    reason_expr = f"""
        CASE WHEN lacks_column THEN 'missing_column'
             WHEN fields IS NULL OR size(fields) != n_columns THEN 'bad_record'
             WHEN {parse_failed_expr} THEN 'bad_number'
        END
    """
    value_cols = [F.col(field.name) for field in layout.fields]
    if layout.keeps_other_columns:
        other_columns_map = F.map_from_arrays(
            "other_headers", _get_fields_at("other_indexes")
        )
        value_cols.append(other_columns_map.alias("other_columns"))
    return (
        typed_df.withColumn("reason", F.expr(reason_expr))
        .withColumn("record_text", F.expr("IF(reason IS NULL, NULL, record_text)"))
        .select(*VALIDATION_RESULT_COLUMNS, *value_cols)
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the ``record_no`` and parsed values of the valid records."""
    return parsed.filter("reason IS NULL").drop(*VALIDATION_RESULT_COLUMNS[1:])


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the invalid records with their source, raw text and rejection reason."""
    return parsed.filter("reason IS NOT NULL").select(*VALIDATION_RESULT_COLUMNS)


def validate_all_feeds(records: DataFrame) -> DataFrame:
    """Return each record's validation result, using ``unknown_feed`` if its feed has no layout."""
    unknown_feed_records = records.filter(
        ~F.col("feed").isin([layout.name for layout in CSV_FEEDS])
    )
    results = [parse_records(records, layout) for layout in CSV_FEEDS]
    results.append(unknown_feed_records.withColumn("reason", F.lit("unknown_feed")))
    return union_all(result.select(*VALIDATION_RESULT_COLUMNS) for result in results)


def _parse_headers(records: DataFrame, layout: Layout) -> DataFrame:
    """Find the column indexes per distinct header. Malformed headers count as missing all columns."""
    header_text = F.col("header_text")
    required_headers = F.lit([field.header for field in layout.fields])
    other_headers = F.array_except("headers", required_headers)

    def index_of(header: Column) -> Column:
        return (F.array_position("headers", header) - 1).cast("int")

    header_lines = records.select(header_text).distinct()
    indexes = F.transform(required_headers, index_of)
    return header_lines.withColumn(
        "headers", F.transform(split_fields(header_text), unescape)
    ).withColumns(
        {
            "n_columns": F.size("headers"),
            "lacks_column": F.coalesce(F.array_min(indexes) < 0, F.lit(True)),
            "indexes": indexes,
            "other_headers": other_headers,
            "other_indexes": F.transform(other_headers, index_of),
        }
    )


def _get_fields_at(indexes_col: str) -> Column:
    """Return the unescaped ``fields`` at the given indexes, with missing values as null."""
    selected_fields = F.transform(
        indexes_col, lambda index: unescape(F.get("fields", index))
    )
    return F.transform(selected_fields, null_if_missing)
