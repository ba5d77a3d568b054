"""Stream Parquet files from a directory and process them with exactly-once semantics.

No job sets a watermark, so late rows are always processed and duplicates are always detected.
The trade-off is unbounded state, which is kept on disk in RocksDB unless the session configures
another state store. Each year's feed starts with empty state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rxscreen.runtime import (
    SHUFFLE_PARTITIONS_SETTING,
    materialize,
    scratch_scope,
    session_settings,
    task_count,
)
from rxscreen.sources.layouts import Layout
from rxscreen.sources.store import Store, Table

# Process backlogs in micro-batches of this size to limit reprocessing after a restart.
BYTES_PER_BATCH = 64 * 2**30

STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession,
    location: str,
    layout: Layout,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files arriving at ``location`` as a stream with the layout's schema."""
    reader = spark.readStream.schema(layout.schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return layout.conform(reader.parquet(location))


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row to arrive for each key.

    Spark's stateful deduplication shuffles every row, so a heavily duplicated key would skew
    one task. To avoid this, each Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "place", [np.arange(len(batch))]
            )
            first_indexes = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("place", "min")])
            yield batch.take(first_indexes["place_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key_cols)
    )


def start_streaming_query(
    stream: DataFrame,
    store: Store,
    name: str,
    sink: Table | Callable[[DataFrame, str], None],
    follow: bool,
) -> StreamingQuery:
    """Start a query that sends each micro-batch's new or updated rows to a table or callback.

    A callback also receives the batch ID. Checkpoints are kept in the store alongside the tables.
    After a restart, the last batch may be replayed with the same ID, and tables that already
    committed it skip it. With ``follow``, the query keeps waiting for new files; otherwise it
    stops after processing all available data.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        # Evaluate the batch exactly once to commit its state, even if every table skips the write.
        batch_id = f"{name}-{epoch_id}"
        with scratch_scope():
            if callable(sink):
                # Read back in the parent session; the micro-batch session lacks adaptive execution.
                sink(materialize(batch_df, read_in=stream.sparkSession), batch_id)
            elif batch_id in sink.batch_ids():
                batch_df.write.format("noop").mode("append").save()
            else:
                sink.add(batch_df, batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/_progress/{name}")
        .foreachBatch(process_batch)
    )
    spark = stream.sparkSession
    settings = {
        key: spark.conf.get(key, default)
        for key, default in STATE_STORE_DEFAULTS.items()
    }
    with session_settings(
        spark, {**settings, SHUFFLE_PARTITIONS_SETTING: str(task_count(spark))}
    ):
        return (writer if follow else writer.trigger(availableNow=True)).start()
