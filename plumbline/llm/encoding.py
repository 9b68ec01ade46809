"""Tokenization from a public `tokenizers` file, cached so each distinct word is encoded once."""

import os
from itertools import chain
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from plumbline.llm.arrays import sizes_to_offsets, batch_slices, concat_ranges
from plumbline.llm.text import byte_lengths, from_utf8, hash_strings, to_utf8

TOKEN_ID = np.dtype("<u4")
MAX_REMEMBERED_IDS = 6_000_000
BYTES_PER_CALL = 1 << 12

# Bytes that cannot start a whitespace character: all but controls, space and four UTF-8 lead bytes.
_IS_WORD_START = np.arange(256) > 0x20
_IS_WORD_START[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_PLAIN_WORD = r"\A[ \n][\pL\pN!-~]+\z"
_PROBE_TEXT = "It's one  test,\n\nof 12 345 words. \n(Née  à  Zoë) "


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


class SharedEncoder:
    """A tokenizer broadcast to the executors. Only the driver needs the tokenizer file."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def local(self) -> "Encoder":
        """Return this worker's encoder, stored on the broadcast so later tasks reuse its cache."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]


class Encoder:
    """Encodes whole texts without special tokens, treating special-token strings as plain text.

    Word-level and byte-level BPE never merge across the space or newline before a word, nor from a
    letter into punctuation. Texts are therefore split at these boundaries, and each segment's ids
    are cached by its hash. Splitting is disabled if it changes the encoding of a probe text.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._forget()
        self._cuts_words = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._cuts_words = (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending `end_id` to each text if given."""
        data, text_offsets = to_utf8(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            separators = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == 0x0A))
            separators = separators[~np.isin(separators + 1, text_offsets)]
            is_boundary[separators] = _IS_WORD_START[data[separators + 1]]
            punctuation = 1 + np.flatnonzero(
                (data[1:] >= ord("!")) & (data[1:] <= ord("/"))
            )
            is_boundary[punctuation] = _IS_ASCII_LETTER[data[punctuation - 1]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_utf8(data, boundaries).dictionary_encode()

        word_indices = words.indices.to_numpy()
        starts, sizes = (
            column[word_indices] for column in self._locate(words.dictionary)
        )
        ids = self._ids[concat_ranges(starts, sizes)]
        offsets = sizes_to_offsets(sizes)[np.searchsorted(boundaries, text_offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _locate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's cache offset and token count, encoding any cache misses."""
        if len(self._ids) > MAX_REMEMBERED_IDS:
            self._forget()
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        hashes = hashes[order]
        positions = np.searchsorted(self._hashes, hashes)
        is_miss = self._hashes[positions] != hashes
        self._remember(words.take(order[is_miss]), hashes[is_miss], positions[is_miss])
        cache_indices = np.empty_like(positions)
        cache_indices[order] = positions + sizes_to_offsets(is_miss)[:-1]
        return self._starts[cache_indices], self._sizes[cache_indices]

    def _remember(
        self, words: pa.Array, hashes: np.ndarray, positions: np.ndarray
    ) -> None:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        id_arrays = [self._ids]
        cache_size = len(self._ids)
        starts, sizes = np.zeros((2, len(words)), np.int32)
        for mask, encode in (is_plain, self._encode_joined), (
            ~is_plain,
            self._encode_each,
        ):
            rows = np.flatnonzero(mask)
            selected_words = words.filter(mask)
            for batch in batch_slices(byte_lengths(selected_words), BYTES_PER_CALL):
                new_ids, offsets = encode(selected_words[batch])
                starts[rows[batch]], sizes[rows[batch]] = cache_size + offsets[
                    :-1
                ], np.diff(offsets)
                id_arrays.append(new_ids)
                cache_size += len(new_ids)
        self._hashes = np.insert(self._hashes, positions, hashes)
        self._starts = np.insert(self._starts, positions, starts)
        self._sizes = np.insert(self._sizes, positions, sizes)
        self._ids = np.concatenate(id_arrays)

    def _encode_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words as one string, which is cheaper and preserves their boundaries."""
        text = to_utf8(words)[0].tobytes().decode()
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        word_starts = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        return np.array(encoding.ids, TOKEN_ID), np.searchsorted(
            token_starts, word_starts
        )

    def _encode_each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        id_lists = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(id_lists), TOKEN_ID), sizes_to_offsets(
            list(map(len, id_lists))
        )

    def _forget(self) -> None:
        # The maximum hash is a sentinel that keeps every binary search result in bounds.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._starts = np.zeros(1, np.int32)
        self._sizes = np.zeros(1, np.int32)
        self._ids = np.zeros(0, TOKEN_ID)
