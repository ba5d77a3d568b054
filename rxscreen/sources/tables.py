"""Read Parquet source tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxscreen.runtime import map_in_parallel
from rxscreen.sources.layouts import Layout


def read_table(spark: SparkSession, location: str, layout: Layout) -> DataFrame:
    """Read a Parquet table, then validate, cast and rename its columns to match the layout."""
    return layout.conform(spark.read.parquet(location))


def get_source_location(data_dir: str, layout: Layout) -> str:
    """Return the source path ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{layout.name}.parquet"


def read_source(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Read a source table from ``data_dir``."""
    return read_table(spark, get_source_location(data_dir, layout), layout)


def read_sources(
    spark: SparkSession, data_dir: str, *layouts: Layout
) -> list[DataFrame]:
    """Read multiple source tables, listing their files and validating their schemas in parallel."""
    tables = map_in_parallel(
        spark, lambda layout: read_source(spark, data_dir, layout), layouts
    )
    return list(tables.values())
