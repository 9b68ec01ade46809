"""Helpers to stream from a landing directory and run queries over all available input."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from plumbline.sources.store import Store
from plumbline.sources.workspace import is_local

# Maximum input size per micro-batch; the remainder is deferred to the next one.
MAX_BYTES_PER_BATCH = 64 * 2**30

_LANDING_OPTIONS = {
    "recursiveFileLookup": "true",
    # By default, Spark skips files more than a week older than the newest file.
    "maxFileAge": "36500d",
}

_STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_SETTINGS = {
    _STATE_PROVIDER_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


def read_landing(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read files under `folder` recursively as a stream with the given schema."""
    options = {
        **_LANDING_OPTIONS,
        "maxBytesPerTrigger": str(MAX_BYTES_PER_BATCH),
        **options,
    }
    return spark.readStream.load(folder, file_format, schema, **options)


def dedup_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row per key no matter how late duplicates arrive.

    Spark shuffles all rows for a key to the task that holds its state. Deduplicating within each
    Arrow batch first limits the skew caused by heavily duplicated keys.
    """
    keys = list(keys)

    def dedup_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_at", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_at", "min")]
            )
            yield batch.take(first_indices["_at_min"].combine_chunks())

    return stream.mapInArrow(dedup_within_batches, stream.schema).dropDuplicates(keys)


def append_stream(
    stream: DataFrame, store: Store, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append the stream to the output `name` with exactly-once semantics; return the full output."""
    path = store.path(name)
    writer = stream.writeStream.format(store.file_format).option("path", path)
    _run_until_caught_up(writer.partitionBy(*partition_by), store, name)
    return store.spark.read.load(path, store.file_format, stream.schema)


def upsert_into(
    stream: DataFrame, store: Store, name: str, key: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregate's updated rows into a table and return the full table."""
    table = store.table(name, key)
    for_each_batch(stream, store, name, lambda updates_df, _: table.upsert(updates_df))
    return (
        table.read()
        if table.exists()
        else store.spark.createDataFrame([], stream.schema)
    )


def for_each_batch(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call `process_batch` with each micro-batch's new or updated rows and its batch ID.

    A batch may be reprocessed after a crash.
    """
    _run_until_caught_up(
        stream.writeStream.outputMode("update").foreachBatch(process_batch), store, name
    )


def _run_until_caught_up(writer: DataStreamWriter, store: Store, name: str) -> None:
    writer = writer.option("checkpointLocation", store.path(f"checkpoints/{name}"))
    with _QUERY_START_LOCK, _default_state_configs(store.spark):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _default_state_configs(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    defaults = (
        {}
        if spark.conf.get(_STATE_PROVIDER_SETTING, None)
        else dict(_ROCKSDB_STATE_SETTINGS)
    )
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 is far too many for local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_configs = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_configs:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_configs:
            spark.conf.unset(name)
