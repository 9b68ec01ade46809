"""Store a corpus as token ids in seekable Zstandard files, written and read by the executors.

    <folder>/shards/<shard>.tokens.zst   sorted by doc_id within and across files
    <folder>/index                       Parquet: doc_id, shard, frame, n_tokens

Each file is written to a temporary path and renamed once complete, and task retries are idempotent.
The index is committed last, so a folder without one does not contain a valid corpus.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from plumbline.llm.arrays import sizes_to_offsets, batch_slices
from plumbline.llm.encoding import TOKEN_ID, Encoder, SharedEncoder
from plumbline.llm.seekable import SeekableReader, SeekableWriter
from plumbline.llm.tables import materialise_and_clean_shuffle, shuffle_partitions
from plumbline.llm.text import blocks, text_or_empty
from plumbline.operators.ordering import running_totals
from plumbline.sources.workspace import make_folder, qualify_path

INDEX_SCHEMA = "doc_id long, shard long, frame long, n_tokens long"
MAX_FRAMES_PER_SHARD = 250_000
TOKENS_PER_BATCH = 1 << 20
_SHARDS_PER_TASK = 1_000_000
_BUFFER_BYTES = 1 << 16

EncodedDocument = tuple[int | None, np.ndarray]


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    tokens_per_shard: int = 1 << 27,
    compression_level: int = 3,
) -> None:
    """Tokenize each text, append `end_id`, and write the documents sorted by `doc_id`.

    Null texts are treated as empty. Every row is written: duplicate ids are ordered by text hash,
    and null ids come last. Other columns are ignored. A file ends with the document that brings it
    to `tokens_per_shard`. The folder must be accessible through an Arrow file system and must not
    already contain a corpus.
    """
    spark = docs.sparkSession
    shared_encoder = SharedEncoder(spark, tokenizer_file)
    make_folder(spark, f"{folder}/shards")
    folder_uri = qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder.local()
        id_bytes = 2 if max(encoder.vocabulary_size - 1, end_id) < 2**16 else 4
        fs, root = FileSystem.from_uri(folder_uri)
        documents = _encode_documents(batches, encoder, end_id)
        first_shard = TaskContext.get().partitionId() * _SHARDS_PER_TASK
        for shard, first_doc in enumerate(documents, first_shard):
            temp_path = f"{root}/shards/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
                writer = SeekableWriter(file, id_bytes, compression_level)
                index = _write_shard(
                    writer, shard, chain([first_doc], documents), tokens_per_shard
                )
            fs.move(temp_path, _shard_path(root, shard))
            yield index

    df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    # Break ties by source partition id so heavily duplicated rows can be split across partitions.
    partitioned_df = df.withColumn("origin", spark_partition_id()).repartitionByRange(
        *sort_keys, "origin"
    )
    sorted_df = partitioned_df.drop("origin").sortWithinPartitions(*sort_keys)
    sorted_df.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(f"{folder}/index")


def read_tokens(
    spark: SparkSession, folder: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read all documents, or decompress only those whose `doc_id` is in `doc_ids_df`.

    Returns `doc_id`, `start` (the token offset in the full corpus), `n_tokens` and `ids`, encoded
    as little-endian unsigned 32-bit integers. A corrupt frame fails the task that reads it.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    shard_sizes = materialise_and_clean_shuffle(
        index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    )
    shards = running_totals(shard_sizes, [], "shard", ["tokens"]).select(
        "shard", "tokens_below"
    )
    if doc_ids_df is not None:
        filtered_index = index.join(doc_ids_df.select("doc_id"), "doc_id", "left_semi")
        frames = sort_array(collect_list("frame")).alias("frames")
        shards = shards.join(filtered_index.groupBy("shard").agg(frames), "shard")
    folder_uri = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder_uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(_shard_path(root, shard["shard"])) as file:
                reader = SeekableReader(io.BufferedReader(file, _BUFFER_BYTES))
                yield from _documents(
                    reader, shard["tokens_below"], shard.get("frames")
                )

    partitioned_df = shards.repartition(shuffle_partitions(spark))
    return partitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[EncodedDocument]:
    for block in blocks(batches):
        ids, offsets = encoder.encode(block["text"], end_id)
        yield from zip(block["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]))


def _write_shard(
    writer: SeekableWriter,
    shard: int,
    documents: Iterator[EncodedDocument],
    token_budget: int,
) -> pa.RecordBatch:
    """Write documents until the shard is full, and return their index rows."""
    doc_ids, lengths = [], []
    for doc_id, ids in documents:
        writer.append(doc_id, ids)
        doc_ids.append(doc_id)
        lengths.append(len(ids))
        token_budget -= len(ids)
        if token_budget <= 0 or len(doc_ids) == MAX_FRAMES_PER_SHARD:
            break
    writer.finish()
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "shard": np.full(len(doc_ids), shard),
            "frame": np.arange(len(doc_ids)),
            "n_tokens": lengths,
        }
    )


def _documents(
    reader: SeekableReader, token_offset: int, frames: list[int] | None
) -> Iterator[pa.RecordBatch]:
    frames = np.arange(len(reader.lengths)) if frames is None else np.array(frames)
    starts = token_offset + sizes_to_offsets(reader.lengths)
    for batch_slice in batch_slices(reader.lengths[frames], TOKENS_PER_BATCH):
        batch_frames = frames[batch_slice]
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids.take(batch_frames),
                "start": starts[batch_frames],
                "n_tokens": reader.lengths[batch_frames],
                "ids": [
                    reader.ids(frame).astype(TOKEN_ID).tobytes()
                    for frame in batch_frames
                ],
            }
        )


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shards/{shard:014d}.tokens.zst"
