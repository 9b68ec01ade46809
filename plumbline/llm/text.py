"""Read texts on executors in size-limited blocks, as bytes or dictionary-encoded words."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from plumbline.llm.arrays import (
    combine,
    sizes_to_offsets,
    row_sums,
    batch_slices,
    concat_ranges,
    combine_chunks,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 2 << 20

_ASCII_SYMBOLS_TO_SPACE = np.array(
    [byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)],
    np.uint8,
)


class Words(NamedTuple):
    """Dictionary-encoded words. Text i is `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def text_or_empty(column: Column | str = "text") -> Column:
    """Prepare text for tasks by converting nulls to empty strings and replacing invalid UTF-8."""
    return make_valid_utf8(coalesce(column, lit("")))


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by `text` size to keep working arrays small. A single text is never split."""
    for batch in batches:
        for rows in batch_slices(byte_lengths(batch["text"]), BLOCK_BYTES):
            yield batch[rows]


def apply_text_udf(
    process_block: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply `process_block` to a text column as an Arrow UDF, one block of texts at a time."""

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        slices = batch_slices(byte_lengths(texts), BLOCK_BYTES)
        return pa.concat_arrays(
            [process_block(combine_chunks(texts[rows])) for rows in slices]
        )

    return arrow_udf(apply_in_blocks, return_type)(text_or_empty(text))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in UTF-8 bytes."""
    return pc.binary_length(texts).to_numpy()


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes, and each text's offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets without copying."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words matching `WORD_PATTERN`, lowercasing ASCII letters only."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = byte_lengths(parts.values) > 0
    encoded = parts.values.filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word)[parts.offsets.to_numpy()]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a uint64 hash of each word, as defined by `split_words`, and per-text offsets.

    Words are read directly from the byte buffer in 8-byte chunks, so no strings are allocated.
    """
    data, text_offsets = to_utf8(texts)
    data = np.append(data, np.full(8, 0x20, np.uint8))
    data |= (data - ord("A") < 26) * np.uint8(0x20)
    in_word = (data != 0x20) & (data - 0x09 > 4)
    continues_word = in_word & np.roll(in_word, 1)
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    sizes = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1 - starts
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        excess_bits = 8 * np.maximum(8 - bytes_left, 0).view(np.uint64)
        return combine(bytes_left, uint64_windows[positions] << excess_bits)

    hashes = hash_chunks(starts, sizes)
    long_words = np.flatnonzero(sizes > 8)
    n_extra_chunks = (sizes[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(long_words), n_extra_chunks)
    chunk_hashes = hash_chunks(
        starts[word_indices] + chunk_offsets, sizes[word_indices] - chunk_offsets
    )
    hashes[long_words] += row_sums(chunk_hashes, sizes_to_offsets(n_extra_chunks))
    return hashes, np.searchsorted(starts, text_offsets)


def normalise_text(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace all but Unicode letters, marks and digits with spaces."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    data, offsets = to_utf8(pc.utf8_lower(cleaned))
    return from_utf8(_ASCII_SYMBOLS_TO_SPACE[data], offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a uint64 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))
