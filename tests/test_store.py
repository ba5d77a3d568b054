"""Tests for atomic table writes and idempotent batch commits."""

from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rxscreen import runtime
from rxscreen.incremental.merge import merge_into
from rxscreen.operators.joins import Lookup
from rxscreen.runtime import create_local_df
from rxscreen.sources import store as store_module
from rxscreen.sources.files import glob_paths
from rxscreen.sources.store import Store
from tests.comparison import assert_rows_equal


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "a folder")


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_df(spark, pairs, "id long, value string")


def test_publish_can_overwrite_its_source_table(store, rows):
    store.publish("t", rows((1, "a"), (2, "b")))
    store.publish("t", store.read("t").filter("id = 2"))
    assert_rows_equal(store.read("t"), [(2, "b")])


def test_failed_write_preserves_last_commit_and_can_be_retried(spark, store, rows):
    table = store.table("t", key=["id"])
    table.replace(rows((1, "a")))
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "id", "IF(id < 7, 'x', raise_error('lost')) value"
    )
    for write in (
        lambda: table.replace(failing_df),
        lambda: table.add(failing_df, "first"),
    ):
        with pytest.raises(PySparkException):
            write()
        assert_rows_equal(table.read(), [(1, "a")])
    table.add(rows((1, "b")), "first")
    assert_rows_equal(table.read(), [(1, "b")])


def test_append_is_idempotent_per_batch_id(store, rows):
    table = store.table("t")
    for batch_id in ("one", "two", "one"):
        table.add(rows((1, batch_id)), batch_id)
    assert_rows_equal(table.read(), [(1, "one"), (1, "two")])


def test_upserts_overwrite_by_key_and_remain_idempotent_after_compaction(
    store, rows, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_BATCHES", 1)
    table = store.table("t", key=["id"])
    table.replace(rows((0, "start"), (1, "start")))
    for batch_num in (1, 2, 3, 4, 5, 1):
        table.add(
            rows((batch_num, f"v{batch_num}"), (batch_num + 1, "ahead")),
            f"batch-{batch_num}",
        )

    assert [version.kind for version in table.versions()].count("compacted") == 5
    assert_rows_equal(
        store.read("t"),
        [(0, "start"), *((n, f"v{n}") for n in range(1, 6)), (6, "ahead")],
    )
    assert_rows_equal(
        table.read(keys=Lookup.of(rows((0, ""), (5, "")))), [(0, "start"), (5, "v5")]
    )


def test_small_upsert_reads_and_rewrites_only_affected_bucket(
    spark, store, rows, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_BATCHES", 2)
    store.table("t", key=["id"]).replace(rows(*((n, "start") for n in range(200))))
    scanned_files = []

    def merge_by_max(combined_df):
        scanned_files.extend(combined_df.inputFiles())
        return combined_df.groupBy("id").agg(F.max("value").alias("value"))

    # The table retains its bucket count even when the session's shuffle partition count changes.
    with runtime.session_settings(spark, {runtime.SHUFFLE_PARTITIONS_SETTING: "1"}):
        table = store.table("t", key=["id"])
        for value in "xyz":
            merge_into(table, rows((7, value)), merge_by_max, value)
        merge_into(table, rows(), merge_by_max, "nothing")

    [compacted] = [
        version for version in table.versions() if version.kind == "compacted"
    ]
    assert (
        len(_get_bucket_dirs(scanned_files + table.scan([compacted]).inputFiles())) == 1
    )
    assert len(_get_bucket_dirs(table.read().inputFiles())) == table.n_buckets > 1
    assert_rows_equal(
        table.read(), ((n, "z" if n == 7 else "start") for n in range(200))
    )


def _get_bucket_dirs(files):
    return {path.split("/")[-2] for path in files if store_module.BUCKET_COL in path}


def test_empty_partitioned_table_preserves_columns(store, rows):
    store.publish("t", rows(), partition_by=["value"])
    assert (store.read("t").columns, store.read("t").count()) == (["id", "value"], 0)


def test_raises_on_missing_table_or_invalid_batch_id(store, rows):
    with pytest.raises(FileNotFoundError, match="never_written"):
        store.read("never_written")
    with pytest.raises(ValueError, match="batch id"):
        store.table("t").add(rows(), "../elsewhere")


def test_store_root_defaults_to_unique_scratch_subdirectory(spark):
    first_root = Store(spark).root
    second_root = Store(spark).root
    assert first_root != second_root
    assert first_root.startswith(runtime.get_scratch_dir(spark))


def test_scratch_scope_cleans_up_only_its_own_temp_tables(spark, store, rows):
    outer_df = runtime.materialize(rows((1, "a")))
    with runtime.scratch_scope():
        [scoped_df] = runtime.run_in_parallel(
            spark, lambda: runtime.materialize(outer_df)
        )
        published_df = store.publish("t", scoped_df)
    assert not glob_paths(spark, scoped_df.inputFiles()[0])
    assert_rows_equal(outer_df.union(published_df), [(1, "a")] * 2)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_scratch_dir(cluster_session)


def test_keyed_write_creates_one_file_per_bucket_without_aqe(spark, store):
    table = store.table("t", key=["id"])
    with runtime.session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        table.add(spark.range(0, 2000, 1, 5), "first")
    assert len(table.read().inputFiles()) == table.n_buckets
    assert table.read().count() == 2000
