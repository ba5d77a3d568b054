"""Versioned output tables with atomic replace, append and upsert operations.

A table is a directory of numbered Parquet versions. Each write goes to a new directory and is
committed by a marker file, so readers still see the last committed state if a job is
interrupted. Data is never overwritten or deleted. Each table supports one writer at a time.

A keyed table is hash-partitioned into buckets by key. A merge reads, and periodically
compacts, only the buckets affected by its batch.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxscreen.functions.keys import quoted
from rxscreen.operators.joins import Lookup, join_lookup
from rxscreen.operators.prepare import latest_per_key
from rxscreen.runtime import new_scratch_path, map_in_parallel, task_count
from rxscreen.sources.files import glob_paths, read_json, write_json

COMMIT_MARKER = "_complete.json"
BUCKET_COL = "key_bucket"
VERSION_COL = "_version"
FULL = "full"
BATCH = "batch"
COMPACTED = "compacted"

# Compact a bucket after this many batches have written to it, to limit read amplification.
MAX_PENDING_BATCHES = 16


class Version(NamedTuple):
    """A committed write: a full snapshot, an incremental batch or a set of compacted buckets."""

    number: int
    kind: str
    label: str
    path: str

    @classmethod
    def at(cls, path: str) -> Version:
        """Parse a version from its directory name."""
        number, kind, label, _ = path.rsplit("/", 1)[1].split(".")
        return cls(int(number), kind, label, path)


class Table:
    """A versioned table. With a ``key``, rows in later batches supersede those with the same key.

    ``bucket_by`` is the subset of key columns used for lookups. It defaults to the full key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.bucket_by = list(bucket_by or key)

    @cached_property
    def n_buckets(self) -> int:
        """The bucket count, fixed at the first writer's task count, which is sized for the data."""
        marker = (
            _read_commit_marker(self.spark, self.latest_folder())
            if self.key and self.exists()
            else {}
        )
        return marker.get("n_buckets", task_count(self.spark))

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        markers = glob_paths(self.spark, f"{self.path}/*/{COMMIT_MARKER}")
        return sorted(
            Version.at(marker.removesuffix(f"/{COMMIT_MARKER}")) for marker in markers
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions())

    def batches(self) -> list[Version]:
        """Return all batches in the table's history, oldest first."""
        return [version for version in self.versions() if version.kind == BATCH]

    def batch_ids(self) -> set[str]:
        """Return the IDs of all committed batches."""
        return {version.label for version in self.batches()}

    def latest_folder(self) -> str:
        """Return the directory of the latest committed version."""
        return self._current_versions()[-1].path

    @contextmanager
    def new_folder(
        self, kind: str = FULL, label: str = "all", schema: StructType | None = None
    ) -> Iterator[str]:
        """Yield a new version directory and commit it if the block exits without an error."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"A batch id may hold letters, digits, '_' and '-', not {label!r}"
            )
        next_version = (
            max((version.number for version in self.versions()), default=0) + 1
        )
        folder = f"{self.path}/{next_version:08d}.{kind}.{label}.{uuid.uuid4().hex[:8]}"
        yield folder
        bucket_spec = {
            "key": self.key,
            "bucket_by": self.bucket_by,
            "n_buckets": self.n_buckets,
        }
        marker = {
            **bucket_spec,
            "schema": None if schema is None else schema.jsonValue(),
        }
        write_json(self.spark, f"{folder}/{COMMIT_MARKER}", marker)

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents with ``rows`` and return them read back from storage.

        ``partition_by`` applies only to tables without a key.
        """
        folder = self._write(rows, FULL, "all", partition_by)
        stored_df = self.spark.read.schema(rows.schema).parquet(folder)
        return (
            stored_df.select(*map(quoted, rows.columns))
            if partition_by or self.key
            else stored_df
        )

    def add(self, rows: DataFrame, batch_id: str) -> None:
        """Append a batch, or upsert it if the table has a key. Skip already committed batch IDs.

        Apart from compaction, only the batch is written, so cost scales with the batch size
        rather than the table size.
        """
        if batch_id in self.batch_ids():
            return
        self._write(rows, BATCH, batch_id)
        if self.key and len(self._current_versions()) > MAX_PENDING_BATCHES:
            if chains_to_compact := [
                chain for chain in self._chains() if len(chain) > MAX_PENDING_BATCHES
            ]:
                self._write(self._current_rows(chains_to_compact), COMPACTED, batch_id)

    def read(self, keys: Lookup | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those matching ``keys``.

        ``keys`` may contain a subset of the key columns, but must include all of ``bucket_by``.
        """
        if not self.key:
            return self.scan(self._current_versions())
        if keys is None:
            return self._current_rows(self._chains())
        return self._newest(self._matching_rows(keys))

    def history(self, keys: Lookup) -> DataFrame:
        """Like :meth:`read`, but keep superseded rows and skip the deduplication shuffle."""
        return self._matching_rows(keys).drop(VERSION_COL)

    def batch(self, batch_id: str) -> DataFrame:
        """Return the rows written by the given batch."""
        return self.scan(
            [version for version in self.batches() if version.label == batch_id]
        )

    def scan(self, versions: Sequence[Version]) -> DataFrame:
        """Return the rows of the given versions without deduplication."""
        return self._rows(version.path for version in versions)

    def _current_versions(self) -> list[Version]:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(
                f"No complete write of the table {self.path} exists."
            )
        snapshot_index = max(
            (i for i, version in enumerate(versions) if version.kind == FULL), default=0
        )
        return versions[snapshot_index:]

    def _bucket(self) -> Column:
        string_cols = (F.col(name).cast("string") for name in self.bucket_by)
        return F.pmod(F.xxhash64(*string_cols), F.lit(self.n_buckets))

    def _write(
        self, rows: DataFrame, kind: str, label: str, partition_by: Sequence[str] = ()
    ) -> str:
        with self.new_folder(kind, label, rows.schema) as folder:
            if self.key:
                rows = _rebalance_by_bucket(rows.withColumn(BUCKET_COL, self._bucket()))
            rows.write.partitionBy(
                [BUCKET_COL] if self.key else list(partition_by)
            ).parquet(folder)
        return folder

    def _chains(self, buckets: Sequence[int] | None = None) -> list[list[str]]:
        """Return each non-empty bucket's version chain as a list of directories, oldest first."""
        kind_by_path = {
            version.path: version.kind for version in self._current_versions()
        }
        bucket_glob = "*" if buckets is None else f"{{{','.join(map(str, buckets))}}}"
        chains = defaultdict(list)
        for folder in glob_paths(
            self.spark, f"{self.path}/*/{BUCKET_COL}={bucket_glob}"
        ):
            version, bucket = folder.rsplit("/", 1)
            if version in kind_by_path:
                chains[bucket] = (
                    [*chains[bucket], folder]
                    if kind_by_path[version] == BATCH
                    else [folder]
                )
        return list(chains.values())

    def _matching_rows(self, keys: Lookup) -> DataFrame:
        join_keys = [name for name in self.key if name in keys.rows.columns]
        lookup = keys.select(*join_keys)
        is_full_key = join_keys == self.key
        bucket_ids = [
            row[0] for row in lookup.rows.select(self._bucket()).distinct().collect()
        ]
        rows = self._aged_rows(
            folder for chain in self._chains(bucket_ids) for folder in chain
        )
        return join_lookup(
            rows, lookup, join_keys, "left_semi", unique_facts=is_full_key
        )

    def _current_rows(self, chains: list[list[str]]) -> DataFrame:
        """Merge on read, shuffling only the batches. The much larger base data is just filtered."""
        base_df = self._rows(chain[0] for chain in chains)
        if all(len(chain) == 1 for chain in chains):
            return base_df
        updates_df = self._aged_rows(folder for chain in chains for folder in chain[1:])
        updated_keys = updates_df.select(*self.key)
        unchanged_df = join_lookup(
            base_df, updated_keys, self.key, "left_anti", unique_facts=True
        )
        return self._newest(updates_df).unionByName(unchanged_df)

    def _rows(self, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(
            _read_commit_marker(self.spark, self.latest_folder())["schema"]
        )
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=bool(self.key)
        )

    def _aged_rows(self, folders: Iterable[str]) -> DataFrame:
        # Paths end in <version>/<bucket>/<file>, where <version> starts with the version number.
        version_number = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -3), ".", 1
        )
        return self._rows(folders).withColumn(VERSION_COL, version_number.cast("long"))

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        return latest_per_key(versioned_df, self.key, [VERSION_COL]).drop(VERSION_COL)


class Store:
    """A job's output directory, with one subdirectory per table."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)

    def table(
        self, name: str, key: Sequence[str] = (), bucket_by: Sequence[str] = ()
    ) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, f"{self.root}/{name}", key, bucket_by)

    def publish(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a table and return its stored rows."""
        return self.table(name).replace(rows, partition_by)

    def publish_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Replace multiple tables in parallel and return their stored rows by table name."""
        return map_in_parallel(
            self.spark, lambda name: self.publish(name, tables[name]), tables
        )

    def read(self, name: str) -> DataFrame:
        """Return a table's current rows, using the key recorded in its commit marker."""
        key = _read_commit_marker(self.spark, self.table(name).latest_folder())["key"]
        return self.table(name, key).read()


def _rebalance_by_bucket(rows: DataFrame) -> DataFrame:
    """Repartition by bucket to avoid writing one small file per task to every bucket.

    Spark ignores the rebalance hint when adaptive query execution is disabled, as in stateful
    streaming micro-batches, so fall back to ``repartition`` in that case.
    """
    aqe_enabled = (
        rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return (
        rows.hint("rebalance", BUCKET_COL)
        if aqe_enabled
        else rows.repartition(BUCKET_COL)
    )


def _read_commit_marker(spark: SparkSession, folder: str) -> dict:
    marker = read_json(spark, f"{folder}/{COMMIT_MARKER}")
    if marker["key"] and "n_buckets" not in marker:
        raise ValueError(
            f"{folder} was written without buckets; start a new output folder."
        )
    return marker
