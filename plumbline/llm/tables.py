"""Helpers for intermediate tables, lookups, and shuffling NumPy arrays without exploding them."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from plumbline.functions.columns import quoted
from plumbline.llm.arrays import to_list_array, flat_values, row_sums, runs
from plumbline.operators.joins import lookup_join
from plumbline.sources.workspace import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make each action in this context delete its shuffle files as soon as it finishes."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous)


def materialise_and_clean_shuffle(df: DataFrame, area: str | None = None) -> DataFrame:
    """Materialise the DataFrame and delete its shuffle files, which are no longer needed."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, area)


def with_lookup_columns(
    df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Left-join `lookup_df` on a possibly skewed or null key, replacing same-named columns."""
    lookup_cols = lookup_df.drop(join_key).columns
    retained_cols = [
        f"own.{quoted(name)}" for name in df.columns if name.lower() not in lookup_cols
    ]
    wrapped_df = df.select(join_key, struct("*").alias("own"))
    return lookup_join(wrapped_df, lookup_df, [join_key], "left").select(
        *retained_cols, *lookup_cols
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partition_by_hash(
    keys: np.ndarray, n_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Partition equal-length arrays by hashed key into one row of lists per non-empty bucket."""
    bucket = (keys.view(np.uint64) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    offsets = runs(bucket)
    lists = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket[offsets[:-1]].astype(np.int32), **lists})


def deliver(
    df: DataFrame,
    n_buckets: int,
    process_bucket: Callable[..., pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Shuffle `partition_by_hash` output and call `process_bucket` with each bucket's arrays.

    Each bucket runs in its own task. Choose `n_buckets` from the data size so each fits in memory.
    """
    value_cols = [name for name in df.columns if name != "bucket"]

    def apply_to_bucket(table: pa.Table) -> pa.Table:
        return pa.table(
            process_bucket(**{name: flat_values(table[name]) for name in value_cols})
        )

    return (
        df.repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(apply_to_bucket, schema)
    )


def sum_counts_by_key(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]], max_keys: int = 1_000_000
) -> Iterator[pa.RecordBatch]:
    """Sum counts by 64-bit key, yielding (key, frequency) batches of about `max_keys` rows."""
    pending = []
    for part in partial_counts:
        pending.append(part)
        if sum(len(keys) for keys, _ in pending) > 1.5 * max_keys:
            pending = [_merge_counts(pending)]
            if len(pending[0][0]) > max_keys:
                yield pa.record_batch(list(pending.pop()), ["key", "frequency"])
    if pending:
        yield pa.record_batch(list(_merge_counts(pending)), ["key", "frequency"])


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([keys.view(np.int64) for keys, _ in partial_counts])
    counts = np.concatenate([counts for _, counts in partial_counts])
    order = np.argsort(keys)
    keys = keys[order]
    offsets = runs(keys)
    return keys[offsets[:-1]], row_sums(counts[order], offsets)
