"""Shuffle and store 64-bit integers as compressed arrays, with one row per shard."""

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from plumbline.llm.arrays import is_sorted, sizes_to_offsets
from plumbline.llm.tables import freeing_shuffles
from plumbline.sources.workspace import claim_folder, remove_if_claimed

# Packed arrays are unique and already compressed, so skip dictionary encoding and compression.
PARQUET_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}
# Header fields: value count, base value, and whether the values are delta-encoded.
_HEADER = "<Iq?"


def pack_arrays(arrays: Iterable[np.ndarray]) -> pa.Array:
    """Losslessly compress each array to bytes. Sorted or narrow-range values compress well."""
    return pa.array(
        [_compress_rows(array, np.array([0, len(array)]))[0] for array in arrays],
        pa.binary(),
    )


def packed_sizes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the number of values in each row of a packed column, or 0 for nulls."""
    sizes = [
        struct.unpack_from(_HEADER, c.as_buffer())[0] if c.is_valid else 0
        for c in column
    ]
    return np.array(sizes, np.int64)


def unpack_arrays(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decompress a packed column into one flat int64 array, in row order."""
    cells = [memoryview(cell.as_buffer()) for cell in column if cell.is_valid]
    headers = [struct.unpack_from(_HEADER, cell) for cell in cells]
    values = np.zeros(sum(size for size, _, _ in headers), "<i8")
    decompressor = zstandard.ZstdDecompressor()
    remaining = values
    for cell, (size, base, is_delta_encoded) in zip(cells, headers):
        data = decompressor.decompress(cell[struct.calcsize(_HEADER) :])
        offset = 0
        residuals = remaining[:size]
        remaining = remaining[size:]
        for plane in _byte_planes(residuals, len(data) // size):
            plane[:] = np.frombuffer(data, plane.dtype, size, offset)
            offset += plane.nbytes
        if is_delta_encoded:
            residuals[0] = base
            residuals.cumsum(out=residuals)
        elif base:
            residuals += base
    return values


def hash_to_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map each signed hash to one of `shards` equal-width, ascending ranges."""
    return ((hashes.view(np.int64) >> 32) + 2**31) * shards >> 32


def dealt(homes: np.ndarray, shards: int, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Partition columns by the shard ids in `homes`: one packed row per `shard`, in input order."""
    if is_sorted(homes):
        order, offsets = slice(None), np.searchsorted(homes, np.arange(shards + 1))
    else:
        order = np.argsort(homes.astype(np.min_scalar_type(shards)), kind="stable")
        offsets = sizes_to_offsets(np.bincount(homes, minlength=shards))
    packed = {
        name: pack_ragged(values[order], offsets) for name, values in columns.items()
    }
    return {"shard": pa.array(np.arange(shards, dtype=np.int32)), **packed}


def pack_ragged(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress a ragged array into a packed column."""
    return pa.array(_compress_rows(values, offsets), pa.binary())


def packed_schema(*names: str) -> str:
    """Return a DDL schema with a `shard` column and the named packed columns."""
    return ", ".join(["shard int", *[f"{name} binary" for name in names]])


def shard_ranges(shards: int, max_passes: int) -> list[range]:
    """Split shards into at most `max_passes` consecutive ranges. Only the last may be shorter."""
    step = -(-shards // max_passes)
    return [range(start, min(start + step, shards)) for start in range(0, shards, step)]


class StagedShards:
    """Rows staged in a new folder by `shard` range, freeing disk space as each pass is consumed."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, pass_ranges: list[range]
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._turns = pass_ranges
        for pass_id in range(len(pass_ranges)):
            claim_folder(spark, f"{folder}/turn={pass_id}")

    def append(self, df: DataFrame) -> None:
        """Append rows to the staging folder and clean up their shuffle files."""
        staged_df = df.withColumn("turn", expr(f"int(shard DIV {len(self._turns[0])})"))
        with freeing_shuffles(self._spark):
            staged_df.write.options(**PARQUET_OPTIONS).parquet(
                self._folder, "append", "turn"
            )

    def read(self) -> DataFrame:
        """Read the unconsumed rows, with their pass number in the `turn` column."""
        return self._spark.read.schema(f"{self._schema}, turn int").parquet(
            self._folder
        )

    def use_up(self) -> Iterator[DataFrame]:
        """Yield the rows of each pass, deleting their files as soon as the iterator advances."""
        for pass_id in range(len(self._turns)):
            yield self.read().filter(col("turn") == pass_id)
            remove_if_claimed(self._spark, f"{self._folder}/turn={pass_id}")


def _compress_rows(values: np.ndarray, offsets: np.ndarray) -> list[bytes | None]:
    """Encode each row as bytes. All but the compression is vectorised, so short rows are cheap."""
    cells = [None] * (len(offsets) - 1)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    if not len(nonempty_rows):
        return cells
    values = values.view(np.int64)
    starts = offsets[nonempty_rows]
    stops = offsets[nonempty_rows + 1]
    is_decreasing = values[1:] < values[:-1]
    is_decreasing[starts[1:] - 1] = False
    is_delta_encoded = not is_decreasing.any()
    residuals = np.empty(len(values), "<i8")
    if is_delta_encoded:
        np.subtract(values[1:], values[:-1], out=residuals[1:])
        bases, residuals[starts] = values[starts], 0
    else:
        bases = np.full(len(starts), values.min())
        np.subtract(values, bases[0], out=residuals)
    width = (int(residuals.view("<u8").max()).bit_length() + 7) // 8
    planes = list(map(np.ascontiguousarray, _byte_planes(residuals, width)))
    compressor = zstandard.ZstdCompressor(level=1)
    for row, start, stop, base in np.column_stack(
        [nonempty_rows, starts, stops, bases]
    ).tolist():
        stream = compressor.compressobj(width * (stop - start))
        parts = [struct.pack(_HEADER, stop - start, base, is_delta_encoded)]
        for plane in planes:
            parts.append(stream.compress(plane[start:stop]))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        cells[row] = b"".join([*parts, stream.flush()])
    return cells


def _byte_planes(residuals: np.ndarray, width: int) -> list[np.ndarray]:
    """Return byte-plane views of the lowest `width` bytes, each compressed as a separate block.

    Bytes of the same significance tend to be similar. The low bytes of hash-sized values are not,
    so they stay together.
    """
    low_planes = [residuals.view("<u4")[::2]] if width > 5 else []
    if width == 8:
        low_planes.append(residuals.view("<u2")[2::4])
    high_bytes = range(sum(plane.itemsize for plane in low_planes), width)
    return low_planes + [
        residuals.view(np.uint8)[byte_index::8] for byte_index in high_bytes
    ]
