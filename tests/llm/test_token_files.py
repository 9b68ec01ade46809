"""Tests that encoding matches the tokenizers library and seekable files round-trip exactly."""

import io
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st

from plumbline.llm import encoding
from plumbline.llm.encoding import Encoder
from plumbline.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from plumbline.llm.token_files import read_tokens, write_tokens
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    encode_text,
    unpack_token_ids,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85    　ab'sΣİ1.é́€日",
    "'ll",
    "<|endoftext|>",
]


@cache
def encoder_of(path):
    return Encoder(Path(path).read_text(encoding="utf-8"))


@settings(deadline=None, database=None, max_examples=300)
@example(texts=["one\n\n", "two"])
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(
    word_tokenizer, byte_tokenizer, texts
):
    for path in (word_tokenizer, byte_tokenizer):
        assert encoder_of(path)._cuts_words
        ids, offsets = encoder_of(path).encode(pa.array(texts), end_id=2)
        encoded = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert encoded == [[*encode_text(path, text), 2] for text in texts]


def test_encoding_is_correct_after_word_cache_reset(byte_tokenizer, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_REMEMBERED_IDS", 100)
    for text in (generate_text(seed, 60) for seed in range(6)):
        ids, _ = encoder_of(byte_tokenizer).encode(pa.array([text]))
        assert ids.tolist() == encode_text(byte_tokenizer, text)


def test_edge_case_rows_round_trip_in_order(spark, odd_docs, word_tokenizer, tmp_path):
    output_dir = str(tmp_path / "a folder")
    write_tokens(odd_docs, output_dir, word_tokenizer, end_id=2, tokens_per_shard=20)
    rows = read_tokens(spark, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [
        *sorted(r[0] for r in EDGE_CASE_ROWS if r[0]),
        None,
        None,
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    stored = [(row.doc_id, unpack_token_ids(row.ids)) for row in rows]
    expected = [
        (row[0], [*encode_text(word_tokenizer, row[1]), 2]) for row in EDGE_CASE_ROWS
    ]
    assert sorted(stored, key=str) == sorted(expected, key=str)

    files = sorted(Path(output_dir).glob("shards/*"))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(b"".join(map(Path.read_bytes, files)))
        .read()
    )
    assert len(files) > 3
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for _, ids in stored for token in ids
    ]


def test_empty_corpus(spark, no_docs, word_tokenizer, tmp_path):
    write_tokens(no_docs, str(tmp_path), word_tokenizer, end_id=2)
    assert read_tokens(spark, str(tmp_path)).isEmpty()


def test_only_requested_documents_are_decompressed(spark, word_tokenizer, tmp_path):
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(doc_id, 50)) for doc_id in range(3)]
    )
    write_tokens(docs_df, str(tmp_path), word_tokenizer, end_id=70_000)
    # Deliberately corrupt the first document's frame.
    file = min(tmp_path.glob("shards/*"))
    file.write_bytes(file.read_bytes()[:30] + bytes(10) + file.read_bytes()[40:])
    (row,) = read_tokens(spark, str(tmp_path), docs_df.filter("doc_id = 1")).collect()
    assert unpack_token_ids(row.ids) == [
        *encode_text(word_tokenizer, generate_text(1, 50)),
        70_000,
    ]
    assert row.start == len(encode_text(word_tokenizer, generate_text(0, 50))) + 1
    with pytest.raises(Exception, match="Frame 0"):
        read_tokens(spark, str(tmp_path)).collect()


def test_corrupt_byte_never_yields_wrong_ids():
    # Write a synthetic file, then corrupt each of its bytes in turn.
    expected = {5: [1, 2, 3], None: [9]}
    writer = SeekableWriter(file := io.BytesIO(), id_bytes=2, level=3)
    for doc_id, ids in expected.items():
        writer.append(doc_id, np.array(ids))
    writer.finish()
    for offset in range(file.tell()):
        corrupted = bytearray(file.getvalue())
        corrupted[offset] ^= 1
        try:
            reader = SeekableReader(io.BytesIO(corrupted))
            actual = {
                key: reader.ids(i).tolist()
                for i, key in enumerate(reader.doc_ids.to_pylist())
            }
        except CorruptFileError:
            continue
        assert (actual, list(reader.lengths)) == (expected, [3, 1])


def test_heavily_duplicated_rows_are_written_across_tasks(
    spark, one_row_many_times, word_tokenizer, tmp_path
):
    write_tokens(one_row_many_times, str(tmp_path), word_tokenizer, 2)
    assert len(list(tmp_path.glob("shards/*.zst"))) >= 4
    length = len(encode_text(word_tokenizer, "the same text")) + 1
    starts = [row.start for row in read_tokens(spark, str(tmp_path)).collect()]
    assert sorted(starts) == list(range(0, 800 * length, length))
