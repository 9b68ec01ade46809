"""Test PPM and unigram scores against a symbol-by-symbol reference implementation."""

import math
from collections import Counter, defaultdict

import pytest
from pytest import approx

from plumbline.llm.lm_scoring import score_documents
from plumbline.llm.ppm import ALPHABET_SIZE, END, START, PartialMatchModel
from plumbline.llm.weights import Corpus
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
    words_of,
)


class ReferencePPMModel:
    """PPM method C with exclusions. Count updates stop at the longest context that predicts the symbol."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = defaultdict(Counter)
        for context, symbol in (step for text in texts for step in self.steps(text)):
            for offset in range(order + 1):
                self.counts[context[offset:]][symbol] += 1
                if self.counts[context[offset:]][symbol] > 1:
                    break

    def steps(self, text):
        data = (
            START * self.order
            + "".join(f"{word} " for word in words_of(text)).encode()
            + END
        )
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (self.counts[context[i:]] for i in range(self.order + 1))
        ):
            total = sum(
                n for candidate, n in counts.items() if candidate not in excluded
            ) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob, excluded = escape_prob * len(counts) / total, excluded | set(
                counts
            )
        return escape_prob / (ALPHABET_SIZE - len(excluded))

    def score(self, text):
        return sum(
            n * math.log10(self.probability(*step))
            for step, n in Counter(self.steps(text)).items()
        )


def test_reference_model_probabilities_sum_to_one():
    model = ReferencePPMModel(["abracadabra"], 2)
    for context in (b"ab", b"xa", b"xx", START * 2):
        assert sum(
            model.probability(context, s) for s in range(256) if s != START[0]
        ) == approx(1)


@pytest.mark.parametrize(("order", "broadcast_keys"), [(0, 3), (3, 0), (6, 200)])
def test_sharded_join_scores_match_reference(spark, order, broadcast_keys):
    train_texts = [generate_text(seed, 80) for seed in range(10)] + ["", "Größe"]
    texts = [*train_texts[8:], generate_text(99, 80), "w1 w2 unseen 日本", "w3 w3 w3"]
    corpus = Corpus(
        make_documents_df(spark, [*enumerate(texts), (0, texts[0]), (0, texts[1])])
    )
    model = PartialMatchModel.fit(
        make_documents_df(spark, list(enumerate(train_texts))), order
    )
    rows = corpus.with_measures(model.measure(corpus, broadcast_keys)).collect()
    reference_model = ReferencePPMModel(train_texts, order)
    assert len(rows) == len(texts) + 2
    assert [row.score for row in rows] == approx(
        [reference_model.score(row.text) for row in rows], rel=1e-7
    )


def test_handles_edge_case_rows(odd_docs):
    train_texts = [
        text for _, text, _, source in EDGE_CASE_ROWS if source in ("a", "b")
    ]
    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    reference_model = ReferencePPMModel(train_texts, 5)
    smoothed_total = counts.total() + len(counts) + 1
    scored_df = score_documents(odd_docs, odd_docs.filter("source IN ('a', 'b')"))
    assert to_multiset(scored_df, "doc_id", "text", "variant") == to_multiset(
        odd_docs, "doc_id", "text", "variant"
    )
    for row in scored_df.collect():
        token_counts = [counts[token] for token in [*words_of(row.text), None]]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(n > 0 for n in token_counts),
        )
        assert row.train_tokens == counts.total()
        assert row.base_score == approx(
            sum(math.log10((n + 1) / smoothed_total) for n in token_counts), rel=1e-8
        )
        assert row.score == approx(reference_model.score(row.text), rel=1e-6)


def test_handles_empty_tables(spark, no_docs):
    assert score_documents(no_docs, no_docs, order=1).isEmpty()
    (row,) = score_documents(
        make_documents_df(spark, [(1, "ab")]), no_docs, order=1
    ).collect()
    assert (row.base_score, row.bits) == (0, approx(4 * math.log2(ALPHABET_SIZE)))
