"""Tests for Kneser-Ney perplexity against a recursive reference, and for quality thresholds."""

import math
import random
from collections import Counter, defaultdict
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pytest
from pytest import approx

from plumbline.llm import kneser_ney, sharded_weights
from plumbline.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNeyModel, discounts
from plumbline.llm.quality import fit_trusted_model, with_quality
from plumbline.llm.shards import pack_arrays, packed_sizes, unpack_arrays
from plumbline.llm.weights import Corpus
from plumbline.sources.workspace import scratch_area, shared_folder
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text, words_of


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        raw_counts = Counter(
            g[i:] for text in texts for g in self.grams(text) for i in range(len(g))
        )
        continuation_counts = Counter(gram[1:] for gram in raw_counts)
        counts = {
            gram: continuation_counts[gram] or n for gram, n in raw_counts.items()
        }
        self.following = defaultdict(dict)
        for gram, n in counts.items():
            self.following[gram[:-1]][gram[-1]] = n
        self.discounts = [
            (
                0,
                *discounts(
                    Counter(n for gram, n in counts.items() if len(gram) == length + 1)
                ),
            )
            for length in range(order)
        ]

    def grams(self, text):
        tokens = [" start", *words_of(text), " end"]
        return [
            tuple(tokens[max(i - self.order, 0) : i]) for i in range(2, len(tokens) + 1)
        ]

    def probability(self, context, word):
        uniform_prob = 1 / (len(self.following[()]) + 1)
        backoff_prob = self.probability(context[1:], word) if context else uniform_prob
        if not (counts := self.following.get(context)):
            return backoff_prob
        discount = self.discounts[len(context)]
        n = counts.get(word, 0)
        discounted_mass = sum(discount[min(count, 3)] for count in counts.values())
        return (n - discount[min(n, 3)] + discounted_mass * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, text):
        log_probs = [
            math.log(self.probability(gram[:-1], gram[-1])) for gram in self.grams(text)
        ]
        return math.exp(-sum(log_probs) / len(log_probs))


TRUSTED_TEXTS = [generate_text(seed, 150, vocabulary=300) for seed in range(20)] + [
    "",
    "w1",
]


def test_discounts():
    assert discounts({1: 100, 2: 50, 3: 20, 4: 10}) == approx((0.5, 1.4, 2.0))
    assert discounts({1: 100, 2: 50}) == FALLBACK_DISCOUNTS


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceNgramModel(TRUSTED_TEXTS, 3)
    for context in [("w0", "w1"), ("unseen", "w2"), (" start",)]:
        probs = [
            model.probability(context, word) for word in [*model.following[()], "new"]
        ]
        assert sum(probs) == approx(1)


@pytest.mark.parametrize(("order", "broadcast_keys"), [(1, 0), (4, 300)])
def test_sharded_join_perplexities_match_reference(spark, order, broadcast_keys):
    texts = [TRUSTED_TEXTS[0], generate_text(50, 150), None, "w1", "unseen W0 w0 words"]
    model = KneserNeyModel.fit(
        make_documents_df(spark, list(enumerate(TRUSTED_TEXTS))), order
    )
    corpus = Corpus(make_documents_df(spark, list(enumerate(texts))))
    reference = ReferenceNgramModel(TRUSTED_TEXTS, order)
    rows = (
        corpus.with_measures(model.measure(corpus, broadcast_keys))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.perplexity for row in rows] == approx(
        list(map(reference.perplexity, texts)), rel=1e-7
    )


def test_batched_fitting_and_scoring_match_reference(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(kneser_ney, "TURN_BYTES", 3000)
    monkeypatch.setattr(sharded_weights, "MIN_KEYS_PER_TURN", 5000)
    trusted_df = make_documents_df(spark, list(enumerate(TRUSTED_TEXTS)))
    model = fit_trusted_model(trusted_df, trusted_df)
    reference = ReferenceNgramModel(TRUSTED_TEXTS, 3)
    assert model.table.count() == sum(map(len, reference.following.values())) + 1

    extra_df = make_documents_df(
        spark, [(seed, generate_text(seed, 100)) for seed in range(80)]
    )
    corpus = Corpus(odd_docs.select(extra_df.columns).union(extra_df))
    rows = corpus.with_measures(model.measure(corpus, 50)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 80
    for row in rows:
        assert row.n_tokens == len(words_of(row.text)) + 1
        assert row.perplexity == approx(reference.perplexity(row.text), rel=1e-7)


def test_model_storage_is_compact_and_leaves_catalog_unchanged(spark, monkeypatch):
    def get_stored_bytes():
        return sum(
            file.stat().st_size
            for file in Path(shared_folder(spark)).rglob("*.parquet")
        )

    @contextmanager
    def track_scratch_usage(session):
        with scratch_area(session) as area:
            yield area
            bytes_with_scratch.append(get_stored_bytes())

    bytes_with_scratch = []
    monkeypatch.setattr(kneser_ney, "scratch_area", track_scratch_usage)
    words = [f"w{i}" for i in range(5000)]
    texts = [
        " ".join(random.Random(seed).choices(words, k=1000)) for seed in range(200)
    ]
    bytes_before = get_stored_bytes()
    tables_before = spark.catalog.listTables()
    model = KneserNeyModel.fit(make_documents_df(spark, list(enumerate(texts))))
    assert (get_stored_bytes() - bytes_before) / model.table.count() < 10
    assert (max(bytes_with_scratch) - bytes_before) / model.table.count() < 10
    assert spark.catalog.listTables() == tables_before


def test_pack_arrays_round_trips():
    int64_min, int64_max = -(2**63), 2**63 - 1
    rows = [
        [],
        [0],
        [7, 7, 7],
        [int64_min, int64_max],
        [int64_max, int64_min, -1, 0],
        list(range(-900, 90_000, 9)),
    ]
    packed = pack_arrays(np.array(row, np.int64) for row in rows)
    assert packed_sizes(packed).tolist() == list(map(len, rows))
    assert unpack_arrays(packed).tolist() == [value for row in rows for value in row]


def test_fits_only_on_deduplicated_trusted_texts(spark):
    texts = [f"w{i % 7} only{i}" for i in range(5000)]
    docs_df = make_documents_df(
        spark, [*enumerate([*texts, texts[0]]), (-1, "distrusted"), (None, "no id")]
    )
    model = fit_trusted_model(
        docs_df, docs_df.filter("doc_id IS DISTINCT FROM -1"), order=1
    )
    reference = ReferenceNgramModel(texts, 1)
    rows = with_quality(docs_df, model).orderBy("doc_id").collect()
    assert model.table.count() == len(reference.following[()])
    for row in rows[:3] + rows[::250]:
        assert row.perplexity == approx(reference.perplexity(row.text), rel=1e-7)


def test_per_language_thresholds_on_edge_case_rows(spark, odd_docs):
    trusted_df = make_documents_df(
        spark, list(enumerate([*TRUSTED_TEXTS, "one two three four"]))
    )
    model = fit_trusted_model(trusted_df, trusted_df.union(trusted_df), order=2)
    rows = with_quality(odd_docs, model, quantile=0.5).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        lang_perplexities = sorted(
            other.perplexity
            for other in rows
            if other.lang == row.lang and words_of(other.text)
        )
        assert (
            row.threshold
            == lang_perplexities[math.ceil(len(lang_perplexities) / 2) - 1]
        )
        assert row.kept == (
            bool(words_of(row.text)) and row.perplexity <= row.threshold
        )


def test_empty_tables(odd_docs, no_docs):
    model = fit_trusted_model(odd_docs, no_docs, order=2)
    assert with_quality(no_docs, model).isEmpty()
    assert {row.perplexity for row in with_quality(odd_docs, model).collect()} == {1}
