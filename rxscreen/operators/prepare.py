"""Shared helpers for projection, null handling and reshaping."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from rxscreen.functions.keys import quoted

MISSING_TEXT = "NA"


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the mapped columns in a single projection, leaving the others unchanged."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given SQL types. NaN becomes null, the only missing value jobs handle."""

    def build_cast_expr(name: str) -> str:
        if name not in types:
            return quoted(name)
        cast_sql = f"CAST({quoted(name)} AS {types[name]})"
        return f"{f'nanvl({cast_sql}, NULL)' if types[name] == 'double' else cast_sql} AS {quoted(name)}"

    return df.selectExpr(*map(build_cast_expr, df.columns))


def uppercase_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to strings and uppercase them."""
    return df.withColumns(
        {name: F.expr(f"upper(STRING({quoted(name)}))") for name in columns}
    )


def fill_nulls_by_role(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Fill nulls with 0 in the numeric columns and with ``'NA'`` in the categorical ones."""
    return df.fillna(0, list(numeric_cols)).fillna(MISSING_TEXT, list(categorical_cols))


def fill_nulls_by_type(df: DataFrame) -> DataFrame:
    """Fill nulls in every numeric and string column, choosing the fill value by data type."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return fill_nulls_by_role(df, numeric_cols, string_cols)


def count_nulls(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``n_rows`` and ``n_null`` for each column, in a single pass."""
    null_counts_sql = ", ".join(
        f"count_if({quoted(name)} IS NULL)" for name in df.columns
    )
    totals = df.agg(
        F.count("*").alias("n_rows"),
        F.expr(f"array({null_counts_sql})").alias("n_null"),
    )
    with_names = totals.withColumn("column_name", F.lit(df.columns))
    exploded = with_names.select(
        "n_rows", F.inline(F.arrays_zip("column_name", "n_null"))
    )
    return exploded.select("column_name", "n_rows", "n_null")


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in the given order. Each task keeps only its local top ``n``."""
    return df.orderBy(*order_by).limit(n)


def unpivot_columns(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    variable_col: str,
    data_type: str = "double",
) -> DataFrame:
    """Unpivot to long format (``id_cols``, ``variable_col``, ``value``), dropping null values."""
    typed_df = cast_columns(df, dict.fromkeys(value_cols, data_type))
    return typed_df.unpivot(
        list(id_cols), list(value_cols), variable_col, "value"
    ).filter("value IS NOT NULL")


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last by ``order_by`` (nulls first).

    Uses an aggregate rather than a window, so hot keys are reduced before the shuffle.
    """
    non_key_cols = [name for name in df.columns if name not in key_cols]
    latest_row = F.max_by(F.struct(*non_key_cols), F.struct(*order_by)).alias("_row")
    return (
        df.groupBy(*key_cols)
        .agg(latest_row)
        .select(*key_cols, "_row.*")
        .select(*df.columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
