"""Tests for FTRL against the published algorithm, and for the classifier on synthetic texts."""

import math

import numpy as np
import pytest
from pytest import approx

from plumbline.llm.arrays import splitmix64
from plumbline.llm.ftrl import Ftrl
from plumbline.llm.toxicity import ToxicityModel
from plumbline.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"
EXAMPLE_SCHEMA = "lot long, label int, features array<int>"


def make_noisy_examples():
    """Build examples where feature 0 sets the label, 1 to 4 are noise, and 5 is the intercept."""
    feature_mask = np.random.default_rng(0).random((200, 6)) < [
        0.3,
        0.5,
        0.5,
        0.02,
        0.02,
        1,
    ]
    return [
        (i, int(row[0]), np.flatnonzero(row).tolist())
        for i, row in enumerate(feature_mask)
    ]


def test_single_shard_matches_published_algorithm(spark):
    rows = make_noisy_examples()
    ftrl = Ftrl(passes=2, epochs_per_pass=2)
    z, n = [0.0] * 6, [0.0] * 6

    def compute_weight(i):
        if abs(z[i]) <= ftrl.l1:
            return 0.0
        denominator = (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        return -(z[i] - math.copysign(ftrl.l1, z[i])) / denominator

    for epoch in range(4):
        for _, label, features in (
            rows[i] for i in np.argsort(splitmix64(np.arange(200) + epoch))
        ):
            weights = {i: compute_weight(i) for i in features}
            gradient = 1 / (1 + math.exp(-sum(weights.values()))) - label
            for i in features:
                sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / ftrl.alpha
                z[i], n[i] = z[i] + gradient - sigma * weights[i], n[i] + gradient**2
    assert ftrl.fit(create_local_df(spark, rows, EXAMPLE_SCHEMA), 6) == approx(
        [compute_weight(i) for i in range(6)]
    )


def test_merged_model_is_sparse_and_independent_of_partitioning(spark):
    examples_df = create_local_df(spark, make_noisy_examples(), EXAMPLE_SCHEMA)
    ftrl = Ftrl(passes=2, examples_per_shard=50)
    weights = ftrl.fit(examples_df, 6)
    assert weights[0] > 4 and weights[5] < -1 and not weights[3:5].any()
    assert ftrl.fit(examples_df.repartition(3), 6).tolist() == weights.tolist()


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where toxic texts contain the stem 'grok' or the skip-gram 'you <word> twit'."""
    templates = [
        "Grok{0}!",
        "you x{0} twit",
        "you x{0}",
        "x{0} twit",
        "twit x{0} you",
        "",
    ]
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {templates[n % 6].format(n)} {generate_text(-n, 20)}",
        )
        for n in range(300)
    ]
    labels_df = create_local_df(
        spark, [(n, int(n % 6 < 2)) for n in range(300)], LABEL_SCHEMA
    )
    return ToxicityModel.fit(make_documents_df(spark, rows), labels_df)


def test_stems_and_skip_grams_generalize_to_unseen_texts(spark, model):
    toxic = [f"{generate_text(1000, 20_000)} “groksome”", "w1 You utter twit w2"]
    clean = [
        generate_text(1000, 20_000),
        "w1 you w2",
        "w3 twit w1 you w2",
        "w1 you",
        "utter twit",
    ]
    docs_df = make_documents_df(spark, list(enumerate(toxic + clean))).coalesce(1)
    assert to_multiset(model.score(docs_df), "text", "predicted") == {
        (t, t in toxic): 1 for t in toxic + clean
    }
    assert len(model.features) < 100


def test_handles_edge_case_rows(spark, odd_docs, no_docs, model):
    assert to_multiset(model.drop_toxic(odd_docs)) == to_multiset(odd_docs)
    scores = to_multiset(
        model.score(odd_docs).filter("text IS NULL OR text = ''"), "score"
    )
    assert list(scores.items()) == [
        ((approx(1 / (1 + math.exp(-model.intercept))),), 3)
    ]
    assert model.score(no_docs).collect() == []

    labels = [
        (1, 1),
        (1, 0),
        (3, 1),
        (4, 0),
        (6, 1),
        (7, None),
        (8, 9),
        (None, 1),
        (99, 1),
    ]
    for label_rows in (labels, [(1, 1)], []):
        fitted_model = ToxicityModel.fit(
            odd_docs,
            create_local_df(spark, label_rows, LABEL_SCHEMA),
            ftrl=Ftrl(passes=1),
        )
        assert fitted_model.score(odd_docs).filter(
            "score BETWEEN 0 AND 1"
        ).count() == len(EDGE_CASE_ROWS)
    assert to_multiset(fitted_model.drop_toxic(odd_docs)) == to_multiset(odd_docs)
