"""Test source targets against hand-computed values, and check the resulting copy counts."""

import math
from collections import Counter

from pytest import approx

from plumbline.llm.mixing import (
    cycled_weights,
    mix,
    named_weights,
    source_targets,
    with_copy_counts,
)
from plumbline.operators import joins, ordering
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, make_documents_df, words_of
from tests.support import index_by_key, get_physical_plan, to_sorted_tuples


def make_corpus_df(spark, source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return make_documents_df(
        spark, [(doc_id, "word", "en", source) for doc_id, source in enumerate(sources)]
    )


def test_redistributes_excess_from_capped_sources(spark):
    # With weights 1, 2, 3, 1, "é" hits its cap immediately, and "a" does so once the excess
    # is redistributed.
    docs = make_corpus_df(spark, {"B": 4000, "a": 700, "é": 100, None: 2200})
    targets_df = source_targets(docs, cycled_weights([1, 2, 3]))
    expected = [
        ("B", 4000, 2300),
        ("a", 700, 2100),
        ("é", 100, 300),
        (None, 2200, 2300),
    ]
    assert to_sorted_tuples(targets_df) == [
        (name, size, approx(target)) for name, size, target in expected
    ]

    mixed_df = mix(docs, targets_df)
    assert "Python" not in get_physical_plan(mixed_df)
    copy_counts = to_multiset(mixed_df, "source", "doc_id")
    for name, size, target in expected:
        counts = [n for (source, _), n in copy_counts.items() if source == name]
        assert sum(counts) == approx(target, rel=0.04)
        assert set(counts) <= {math.floor(target / size), math.ceil(target / size)}
    assert (
        to_multiset(mix(docs.repartition(3), targets_df), "source", "doc_id")
        == copy_counts
    )
    assert to_multiset(mix(docs, targets_df, seed=1), "source", "doc_id") != copy_counts


def test_excludes_unlisted_sources_and_caps_targets_at_max_rate(spark):
    docs = make_corpus_df(spark, {"a": 10, "b": 10, "c": 80})
    targets_df = source_targets(docs, named_weights({"a": 1, "b": 5}), max_rate=2)
    assert to_sorted_tuples(targets_df) == [("a", 10, 20), ("b", 10, 20), ("c", 80, 0)]


def test_many_sources_do_not_require_broadcast_or_single_partition(spark, monkeypatch):
    docs = make_corpus_df(spark, {f"s{i}": 1 + i % 7 * (i % 5) for i in range(150)})

    def compute_copy_counts():
        return to_sorted_tuples(
            with_copy_counts(docs, source_targets(docs, cycled_weights([1, 2, 3])))
        )

    expected = compute_copy_counts()
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 10)
    assert compute_copy_counts() == expected


def test_handles_edge_case_rows(odd_docs, no_docs):
    source_sizes = Counter()
    for _, text, _, source in EDGE_CASE_ROWS:
        source_sizes[source] += len(words_of(text))
    targets_df = source_targets(odd_docs, cycled_weights([1, 2, 3]))
    assert {
        name: row.source_size
        for name, row in index_by_key(targets_df, "source").items()
    } == source_sizes
    mixed_df = mix(odd_docs, targets_df)
    assert mixed_df.columns == odd_docs.columns
    is_small_source = "NOT source <=> 'a'"
    assert to_multiset(mixed_df.filter(is_small_source)) == {
        row: 3 * n for row, n in to_multiset(odd_docs.filter(is_small_source)).items()
    }
    assert (
        with_copy_counts(odd_docs, targets_df)
        .filter(is_small_source)
        .filter("copies <> 3")
        .isEmpty()
    )
    for no_text_df in (no_docs, odd_docs.filter("text IS NULL")):
        assert mix(
            no_text_df, source_targets(no_text_df, cycled_weights([1]))
        ).isEmpty()
