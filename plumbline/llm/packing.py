"""Pack examples into training sequences using three-dimensional vector bin packing.

Each example consumes tokens, one segment and loss tokens. Sequences are filled with the
dot-product heuristic (Panigrahy et al., 2011): among the pending pieces that fit, pick the one
whose demand best aligns with the remaining capacity, with both normalised by the limits.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    count,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from plumbline.llm.arrays import batch_slices
from plumbline.llm.encoding import Encoder, SharedEncoder
from plumbline.llm.text import BLOCK_BYTES, byte_lengths, text_or_empty
from plumbline.operators.joins import lookup_join

COPIES_PER_TASK = 10_000
PIECES_PER_BATCH = 2048
_NUMERIC_COLUMNS = ("doc_id", "copy_no", "start", "length", "loss_tokens", "doc_tokens")
_POSITION_COLUMNS = ("sequence_id", "offset")


class SequenceLimits(NamedTuple):
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


class Piece(NamedTuple):
    """A slice of an example's token ids from `start`. The first `unscored` are loss-masked."""

    doc_id: int | None
    copy_no: int
    doc_tokens: int
    start: int
    unscored: int
    ids: np.ndarray

    @property
    def needs(self) -> tuple[int, int, int]:
        """The capacity this piece consumes in each dimension of `SequenceLimits`."""
        return len(self.ids), 1, len(self.ids) - self.unscored

    def cut(self, tokens: int, loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix that fits the given capacity and the remainder."""
        length = min(tokens, self.unscored + loss_tokens)
        head = self._replace(unscored=min(self.unscored, length), ids=self.ids[:length])
        return head, self._replace(
            start=self.start + length,
            unscored=self.unscored - head.unscored,
            ids=self.ids[length:],
        )


def pack_examples(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    max_gap: int | None = None,
    pool_size: int = 2048,
) -> DataFrame:
    """Tokenize examples and assign every token to exactly one piece of one sequence.

    An example is its optional `prompt` column, followed by its text and `end_id`. Only the prompt
    is loss-masked. An example is split only if it exceeds the sequence limits or, when `max_gap` is
    set, to fill a gap of more than that many tokens. Examples are shuffled by hash and packed in
    pools of `pool_size` pieces.

    Returns one row per piece with `doc_id`, `copy_no`, `start` (within the example), `length`,
    `loss_tokens` (the number of trailing tokens included in the loss), `doc_tokens`, `sequence_id`,
    `offset` (within the sequence) and `ids` (little-endian uint32).

    Null texts and prompts are treated as empty, and a null `doc_id` is preserved. Duplicate rows
    are all packed and shuffled independently, each with its own `copy_no`; the numbering may have
    gaps when more than `COPIES_PER_TASK` rows share a `doc_id`. Other columns are ignored.
    """
    if min(limits) < 1:
        raise ValueError("Every limit must be at least 1")
    shared_encoder = SharedEncoder(docs.sparkSession, tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = _encode_examples(batches, shared_encoder.local(), end_id)
        sequences = fill_sequences(examples, limits, max_gap, pool_size)
        return _pieces_to_batches(
            enumerate(sequences, TaskContext.get().partitionId() << 32)
        )

    examples_df = docs.select(
        col("doc_id").cast("long"),
        text_or_empty(prompt or lit("")).alias("prompt"),
        text_or_empty().alias("text"),
    )
    schema = ", ".join(
        f"{name} long" for name in (*_NUMERIC_COLUMNS, *_POSITION_COLUMNS)
    )
    return _shuffle_rows(examples_df).mapInArrow(
        pack_partition, f"{schema}, ids binary"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with unpadded `ids` and per-segment lengths and loss tokens."""
    segments = sort_array(
        collect_list(struct("offset", "length", "loss_tokens", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(segments.alias("segments"))
        .select(
            "sequence_id",
            aggregate("segments.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("segments.length").alias("lengths"),
            col("segments.loss_tokens").alias("loss_tokens"),
        )
    )


def fill_sequences(
    examples: Iterable[Piece],
    limits: SequenceLimits,
    max_gap: int | None,
    pool_size: int,
) -> Iterator[list[Piece]]:
    """Split examples to fit the limits and pack the pieces one pool at a time."""
    pool = []
    for remainder in examples:
        while len(remainder.ids):
            piece, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            if len(piece.ids) == limits.tokens:
                yield [piece]
            else:
                pool.append(piece._replace(ids=piece.ids.copy()))
            if len(pool) == pool_size:
                yield from _pack_pool(pool, limits, max_gap)
                pool = []
    yield from _pack_pool(pool, limits, max_gap)


def _shuffle_rows(df: DataFrame) -> DataFrame:
    """Shuffle rows across partitions by hash and give each duplicate a distinct `copy_no`.

    Duplicates differ only in their source partition, so hot keys are salted by partition id.
    """
    salt_counts = df.groupBy("doc_id").agg(
        ceil(count("*") / COPIES_PER_TASK).alias("salts")
    )
    joined = lookup_join(
        df, salt_counts.filter("salts > 1"), ["doc_id"], "left"
    ).fillna({"salts": 1})
    salted = joined.withColumns(
        {"content": xxhash64(*df.columns), "salt": spark_partition_id() % col("salts")}
    )
    row_index = (
        row_number().over(Window.partitionBy("content", "salt").orderBy("doc_id")) - 1
    )
    numbered = salted.withColumn("copy_no", row_index * col("salts") + col("salt"))
    shuffled = numbered.sortWithinPartitions(xxhash64("content", "copy_no"))
    return shuffled.select(*df.columns, "copy_no")


def _pack_pool(
    pool: list[Piece], limits: SequenceLimits, max_gap: int | None
) -> Iterator[list[Piece]]:
    """Drain the pool into packed sequences. Ties go to the first piece in the pool."""
    demands = np.array([piece.needs for piece in pool], float).reshape(-1, 3).T.copy()
    scale = 1 / np.square(limits, dtype=float)
    while pool:
        sequence, capacity = [], np.array(limits)
        while pool and capacity[0] and capacity[1]:
            pending = demands[:, : len(pool)]
            scores = (capacity * scale) @ pending
            feasible_scores = scores * (
                (pending[0] <= capacity[0]) & (pending[2] <= capacity[2])
            )
            if feasible_scores[best := feasible_scores.argmax()] > 0:
                pool[best], pool[-1] = pool[-1], pool[best]
                piece = pool.pop()
                demands[:, best] = demands[:, len(pool)]
            elif max_gap is not None and min(capacity[0], capacity[2]) > max_gap:
                best = scores.argmax()
                piece, pool[best] = pool[best].cut(int(capacity[0]), int(capacity[2]))
                demands[:, best] = pool[best].needs
            else:
                break
            sequence.append(piece)
            capacity -= piece.needs
        yield sequence


def _encode_examples(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[Piece]:
    for batch in batches:
        sizes = byte_lengths(batch["prompt"]) + byte_lengths(batch["text"])
        for block in (
            batch[row_slice] for row_slice in batch_slices(sizes, BLOCK_BYTES)
        ):
            encoded = encoder.encode(block["prompt"]), encoder.encode(
                block["text"], end_id
            )
            prompts, texts = (np.split(ids, offsets[1:-1]) for ids, offsets in encoded)
            keys = zip(block["doc_id"].to_pylist(), block["copy_no"].to_pylist())
            for (doc_id, copy_no), prompt, text in zip(keys, prompts, texts):
                ids = np.concatenate([prompt, text])
                yield Piece(doc_id, copy_no, len(ids), 0, len(prompt), ids)


def _pieces_to_batches(
    sequences: Iterable[tuple[int, list[Piece]]],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [
            *((name, pa.int64()) for name in (*_NUMERIC_COLUMNS, *_POSITION_COLUMNS)),
            ("ids", "binary"),
        ]
    )
    rows = []
    for sequence_id, pieces in sequences:
        offset = 0
        for piece in pieces:
            length, _, loss_tokens = piece.needs
            span_fields = piece.start, length, loss_tokens, piece.doc_tokens
            rows.append(
                (
                    piece.doc_id,
                    piece.copy_no,
                    *span_fields,
                    sequence_id,
                    offset,
                    piece.ids.tobytes(),
                )
            )
            offset += length
        if len(rows) >= PIECES_PER_BATCH:
            yield pa.record_batch(list(zip(*rows)), schema=schema)
            rows = []
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)
