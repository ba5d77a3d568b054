"""Session-level helpers: scratch tables, checkpoints and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxscreen.sources.files import ScratchFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_ACTIONS = 8

_scoped_folders: ContextVar[list[ScratchFolder]] = ContextVar("scoped_folders")


def get_scratch_dir(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder on shared storage."
            )
        scratch_dir = tempfile.mkdtemp(prefix="rxscreen-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/rxscreen-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, compressed: bool = True, read_in: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table that survives executor loss, and read it back.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer size statistics.
    It is deleted when the application or the enclosing :func:`scratch_scope` exits. It is read
    with the ``read_in`` session if given, otherwise with the session of ``df``.
    """
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession)
    options = (
        {}
        if compressed
        else {"compression": "none", "parquet.enable.dictionary": False}
    )
    df.write.options(**options).parquet(path)
    _scoped_folders.get([]).append(ScratchFolder(spark, path))
    return (read_in or spark).read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Required for long-running jobs."""
    token = _scoped_folders.set([])
    try:
        yield
    finally:
        for folder in _scoped_folders.get():
            folder.remove()
        _scoped_folders.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, preserving its partitioning."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use where Spark cannot choose it adaptively.

    This is the session's shuffle partition count, capped at the number of cores in local mode.
    """
    sc = spark.sparkContext
    n_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    is_local = sc.master.startswith("local")
    return min(n_partitions, sc.defaultParallelism) if is_local else n_partitions


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def map_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_in_parallel(spark, *(partial(action, item) for item in items)))
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as model parameters, and a DDL schema.

    Converting via Arrow produces a local relation, so reading it does not start Python workers.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
