"""Test the forward algorithm against exhaustive segmentation, and predictions on edge cases."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from plumbline.llm.language_id import LanguageModel
from plumbline.llm.lattice import Lattice, PieceTrie
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, make_documents_df

VOCABULARY = [bytes([byte]) for byte in range(256)] + [
    b"ab",
    b"aba",
    b"ba",
    b"baab",
    "é".encode(),
]
# Two synthetic languages that differ only in their character bigrams.
TRAINING_ROWS = [
    (1, "ab abab ab ababab", "first", None),
    (2, "aabb bbaa aabb", "second", None),
]


def enumerate_segmentations(word):
    if not word:
        return [()]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(VOCABULARY)
        if word.startswith(piece)
    ]
    return [
        (piece_id, *rest)
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


def test_lattice_sums_over_all_segmentations():
    words = ["ababaab", "a", "", "ébaab", "xyz"]
    piece_probs = np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY)), 2).T
    lattice = Lattice(pa.array(words), PieceTrie.of(VOCABULARY))
    log_likelihoods = lattice.log_likelihoods(np.log(piece_probs))
    posteriors = lattice.edge_shares(np.log(piece_probs[lattice.pieces, 0]))
    for word_index, word in enumerate(words):
        path_probs = {
            pieces: piece_probs[list(pieces)].prod(axis=0)
            for pieces in enumerate_segmentations(word.encode())
        }
        total = sum(path_probs.values())
        expected_counts = np.zeros(len(VOCABULARY))
        for pieces, prob in path_probs.items():
            np.add.at(expected_counts, list(pieces), prob[0] / total[0])
        word_mask = lattice.words == word_index
        assert log_likelihoods[word_index] == approx(np.log(total))
        assert np.bincount(
            lattice.pieces[word_mask], posteriors[word_mask], len(VOCABULARY)
        ) == approx(expected_counts)


def test_very_long_word_does_not_underflow():
    lattice = Lattice(pa.array(["z" * 70_000]), PieceTrie.of(VOCABULARY))
    assert lattice.log_likelihoods(np.full(len(VOCABULARY), -5.0)) == approx([-350_000])


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        make_documents_df(spark, [*TRAINING_ROWS, (3, "x", None, None)]), VOCABULARY
    )


def test_distinguishes_languages_and_drops_low_confidence_texts(spark, model):
    texts = ["Abab, AB ab!", "bbaa aabb", "qqq", "12 + 3", None]
    docs = make_documents_df(spark, list(enumerate(texts)))
    rows = model.predict(docs).orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows[:2] + rows[3:]] == [
        "first",
        "second",
        "und",
        "und",
    ]
    assert to_multiset(model.keep_identified(docs, 0.9), "doc_id") == {(0,): 1, (1,): 1}
    assert to_multiset(model.keep_identified(docs, 0.9, ["second"]), "doc_id") == {
        (1,): 1
    }


def test_prediction_uses_end_of_long_text_without_whitespace(spark, model):
    docs = make_documents_df(spark, [(1, "aabb" * 1000 + "ab" * 500_000)])
    assert model.predict(docs).first().lang_pred == "first"


def test_handles_edge_case_rows(odd_docs, no_docs, model):
    edge_case_model = LanguageModel.fit(odd_docs, VOCABULARY, steps=1)
    rows = edge_case_model.predict(odd_docs).collect()
    assert Counter(row[:4] for row in rows) == Counter(EDGE_CASE_ROWS)
    for row in rows:
        if any(char.isalpha() for char in row.text or ""):
            assert row.lang_pred in ("de", "en") and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert to_multiset(edge_case_model.keep_identified(odd_docs)) < to_multiset(
        odd_docs
    )
    assert model.predict(no_docs).collect() == []
    assert np.exp(edge_case_model.log_p.astype(float)).sum(axis=0) == approx([1, 1])


def test_identifies_no_languages_without_training_rows(odd_docs, no_docs):
    empty_model = LanguageModel.fit(no_docs, VOCABULARY, steps=1)
    assert set(to_multiset(empty_model.predict(odd_docs), "lang_pred", "score")) == {
        ("und", 0)
    }
    assert empty_model.keep_identified(odd_docs, -math.inf).isEmpty()
