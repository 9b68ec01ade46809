"""Append-only tables written once per micro-batch and partitioned by case ID hash bucket."""

import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from plumbline.schema import ID
from plumbline.sources.store import SUCCESS_MARKER, Store
from plumbline.sources.tables import create_local_df
from plumbline.sources.workspace import exists, list_subfolders, touch

BUCKET = "id_bucket"
# Part of the storage layout: tables written with a different bucket count are incompatible.
NUM_BUCKETS = 16

_BATCH_FOLDER = re.compile(r"batch=(\d+)_\w+")


def with_bucket(df: DataFrame) -> DataFrame:
    """Add the `id_bucket` column if it is not already present."""
    if BUCKET in df.columns:
        return df
    return df.withColumn(BUCKET, pmod(xxhash64(ID), NUM_BUCKETS).cast("int"))


@dataclass(frozen=True)
class BatchTable:
    """A table with one directory per micro-batch. Writes are idempotent per batch ID."""

    store: Store
    name: str
    schema: str

    def add(self, batch_id: int, df: DataFrame) -> set[int]:
        """Write a batch unless it is already committed, and return its non-empty bucket IDs."""
        spark, folder = self.store.spark, self._folders().get(batch_id)
        if folder is None:
            folder = self.store.path(f"{self.name}/batch={batch_id}_{uuid.uuid4().hex}")
            rebalanced_df = with_bucket(df).hint("rebalance", BUCKET)
            rebalanced_df.write.partitionBy(BUCKET).save(folder, self.store.file_format)
            touch(spark, f"{folder}/{SUCCESS_MARKER}")
        return {
            int(name.removeprefix(f"{BUCKET}="))
            for name in list_subfolders(spark, folder)
        }

    def read(
        self,
        batch_ids: Collection[int] | None = None,
        buckets: Collection[int] = range(NUM_BUCKETS),
    ) -> DataFrame:
        """Read the given batches (all by default), pruning partitions outside `buckets`."""
        spark = self.store.spark
        folders = [
            path
            for batch_id, path in self._folders().items()
            if batch_ids is None or batch_id in batch_ids
        ]
        if not folders or not buckets:
            return create_local_df(spark, [], self.schema)
        schema = f"{self.schema}, batch string, {BUCKET} int"
        root = self.store.path(self.name)
        df = spark.read.load(folders, self.store.file_format, schema, basePath=root)
        return df.filter(col(BUCKET).isin(*buckets)).drop("batch", BUCKET)

    def _folders(self) -> dict[int, str]:
        spark = self.store.spark
        root = self.store.path(self.name)
        attempts = filter(
            None, map(_BATCH_FOLDER.fullmatch, list_subfolders(spark, root))
        )
        return {
            int(attempt[1]): f"{root}/{attempt[0]}"
            for attempt in attempts
            if exists(spark, f"{root}/{attempt[0]}/{SUCCESS_MARKER}")
        }
