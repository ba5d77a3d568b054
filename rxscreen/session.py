"""SparkSession setup and default configuration for the screening jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from rxscreen.runtime import get_scratch_dir

# These settings only affect performance and scratch space usage, not job results.
SETTINGS = {
    # Clean up checkpoints that are no longer referenced by any DataFrame.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A screening run compiles several hundred codegen stages and reuses most of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, failing fast if it has no shared scratch directory.

    If ``master`` is omitted, it is taken from ``spark-submit``.
    """
    builder = SparkSession.builder.appName("rxscreen").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    get_scratch_dir(spark)
    return spark
