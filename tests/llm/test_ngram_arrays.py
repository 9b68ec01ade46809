"""Tests that n-gram hashing, sorting, packing and lookup are exact and vectorized."""

import cProfile
import pstats
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm import arrays, kneser_ney, sharded_weights, shards, text
from tests.llm.corpora import words_of

INTEGERS = st.integers(-(2**63), 2**63 - 1) | st.integers(-4, 4)
# Synthetic data: whitespace, letters, adjacent ASCII characters, and fragments of long words.
TEXT_FRAGMENTS = [
    *" \t\n\r\x00\x08\x0e\xa0@AZ[`az{É日",
    "12345678",
    "abcdefgh",
    "ABCDEFG",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=6
)


def test_ngram_hashing_avoids_per_word_calls(monkeypatch):
    hash_spy = Mock(wraps=xxhash.xxh3_64_intdigest)
    monkeypatch.setattr(xxhash, "xxh3_64_intdigest", hash_spy)
    keys, _ = kneser_ney._ngram_keys(
        pa.array([" ".join(f"word{n}" for n in range(20_000))]), 3
    )
    assert len(set(keys[1].tolist())) == 20_002
    assert hash_spy.call_count == 0


def test_sharding_makes_few_calls_per_shard():
    values = np.random.default_rng(0).integers(0, 200, 20_000)
    profile = cProfile.Profile()
    packed = profile.runcall(shards.dealt, np.arange(20_000) // 10, 2000, value=values)
    assert shards.unpack_arrays(packed["value"]).tolist() == values.tolist()
    assert pstats.Stats(profile).total_calls / 2000 < 10


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_match_only_for_equal_words(texts):
    texts = [
        *texts,
        "12345678abcdefgh abcdefgh12345678 ABCDEFGH12345678 a a\x00 \x00a",
        *texts,
    ]
    hashes, offsets = text.hash_words(pa.array(["cut off", *texts])[1:])
    words = [word for doc in texts for word in words_of(doc)]
    assert np.diff(offsets).tolist() == [len(words_of(doc)) for doc in texts]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


@settings(deadline=None, database=None)
@given(st.lists(INTEGERS))
def test_unique_with_inverse_is_exact_for_narrow_and_wide_ranges(values):
    distinct, inverse = arrays.unique_with_inverse(np.array(values, np.int64))
    assert distinct.tolist() == sorted(set(values))
    assert distinct[inverse].tolist() == values


@pytest.mark.parametrize("arrange", [np.array, np.sort])
@pytest.mark.parametrize("width", range(1, 9))
def test_pack_ragged_round_trips_every_byte_width(width, arrange):
    values = arrays.splitmix64(np.arange(500)).view(np.int64) >> 64 - 8 * width
    offsets = np.array([0, 0, 1, 4, 4, 500, 500])
    rows = [arrange(values[start:stop]) for start, stop in pairwise(offsets)]
    packed = shards.pack_ragged(np.concatenate(rows), offsets)
    for i, row in enumerate(rows):
        assert shards.unpack_arrays(packed[i : i + 1]).tolist() == row.tolist()


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        INTEGERS | st.integers(0, 50).map(lambda n: n << 40), st.integers(-99, 99)
    ),
    st.lists(INTEGERS),
)
def test_weight_lookup_handles_hash_collisions(weight_by_key, extra_keys):
    keys = np.array(list(weight_by_key), np.int64)
    weights = np.array(list(weight_by_key.values()), np.int64)
    query_keys = [*weight_by_key, *extra_keys, 0, 1]
    is_found, found_weights = sharded_weights._build_lookup(keys, weights)(
        np.array(query_keys, np.int64)
    )
    assert is_found.tolist() == [key in weight_by_key for key in query_keys]
    assert found_weights.tolist() == [weight_by_key.get(key, 0) for key in query_keys]
