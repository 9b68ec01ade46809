"""Tasks process texts in blocks. Each result must be independent of other texts in the block."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm import kneser_ney, ppm, shingle_sets, text, toxicity
from plumbline.llm.tables import sum_counts_by_key
from tests.llm.corpora import words_of

TEXTS = st.lists(
    st.text(" \n\t\x0b\x00\x85\xa0aBé日.“", max_size=20), min_size=1, max_size=6
)


def shingles(texts, _):
    return shingle_sets._extract_shingles(texts, 3)


def byte_contexts(texts, _):
    return ppm._encode_windows(texts, 5)


def word_ngrams(texts, _):
    keys, offsets = kneser_ney._ngram_keys(texts, 3)
    return keys.T, offsets


def hashed_features(texts, block):
    vocabulary = np.unique(
        np.concatenate([hashes for _, hashes in toxicity._extract_features(block)])
    )
    return toxicity._match_features(texts, pd.Index(vocabulary))


@pytest.mark.parametrize(
    "describe", [shingles, byte_contexts, word_ngrams, hashed_features]
)
@settings(deadline=None, database=None)
@given(TEXTS)
def test_block_features_match_single_text_features(describe, texts):
    block = pa.array(texts)
    values, offsets = describe(block, block)
    for row, (start, stop) in enumerate(pairwise(offsets)):
        assert np.array_equal(
            values[start:stop], describe(block[row : row + 1], block)[0]
        )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_matches_regex_reference(texts):
    vocabulary, codes, offsets = text.split_words(pa.array(["cut off", *texts])[1:])
    actual = [
        vocabulary.take(codes[start:stop]).to_pylist()
        for start, stop in pairwise(offsets)
    ]
    assert actual == list(map(words_of, texts))


def test_blocks_respect_size_limit_and_isolate_oversized_text(monkeypatch):
    monkeypatch.setattr(text, "BLOCK_BYTES", 4)
    batch = pa.record_batch({"text": ["ab", "", "é", "long text", "a"]})
    actual = [block["text"].to_pylist() for block in text.blocks([batch])]
    assert actual == [["ab", "", "é"], ["long text"], ["a"]]


def test_sum_counts_by_key_preserves_counts_across_flushes():
    key_batches = np.random.default_rng(0).integers(-20, 20, (30, 6))
    totals = Counter()
    for batch in sum_counts_by_key(
        ((keys, np.ones(6, int)) for keys in key_batches), max_keys=10
    ):
        assert len(batch) <= 15 + 6
        totals.update(dict(zip(*batch.to_pydict().values())))
    assert totals == Counter(key_batches.ravel().tolist())
