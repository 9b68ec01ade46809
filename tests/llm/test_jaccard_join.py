"""Test the prefix-tree join against a brute-force pairwise set comparison."""

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm import jaccard_join, shingle_sets
from plumbline.llm.arrays import sizes_to_offsets
from plumbline.llm.jaccard_join import drop_near_duplicates, near_duplicates
from plumbline.llm.set_trie import Sets, SetTrie
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    find_connected_components,
    generate_text,
    words_of,
)


def expected_groups(rows):
    sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}
        for words in (words_of(row[1]) for row in rows)
    ]
    adjacency = [
        [bool(a) and 100 * len(a & b) >= 75 * len(a | b) for a in sets] for b in sets
    ]
    groups = find_connected_components([row[0] for row in rows], adjacency)
    return Counter(
        (doc_id, len(shingles), *rest)
        for shingles, (doc_id, *rest) in zip(sets, groups)
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(4)}"
    return " ".join(words)


def test_finds_all_links_with_split_chunks_and_salted_shingles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SETS_PER_CHUNK", 8)
    monkeypatch.setattr(shingle_sets, "MIN_HOT_COUNT", 20)
    monkeypatch.setattr(shingle_sets, "POSTINGS_PER_BUCKET", 4000)
    hot_text = generate_text(1, 90)
    shared_suffix = generate_text(2, 60)
    unique_words = [f"u{n}" for n in range(200)]
    texts = [apply_random_edits(hot_text, seed, seed % 4) for seed in range(120)]
    texts += [
        apply_random_edits(generate_text(seed % 10 + 3, 70), seed, seed % 3)
        for seed in range(50)
    ]
    texts += [f"{generate_text(seed + 20, seed)} {shared_suffix}" for seed in range(40)]
    texts += [" ".join(unique_words[start : start + 74]) for start in range(0, 120, 10)]
    texts += ["a b c d e f g h", "a b c d e f g", "a b c d e f"]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    expected = expected_groups(rows)
    assert to_multiset(near_duplicates(make_documents_df(spark, rows))) == expected
    groups_df = near_duplicates(make_documents_df(spark, rows), count_links=False)
    assert to_multiset(groups_df) == Counter(row[:2] + row[3:] for row in expected)


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    candidate_counts = []
    original_search = jaccard_join._search

    def search_spy(sets_df, candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_search(sets_df, candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "SETS_PER_CHUNK", 10)
    monkeypatch.setattr(jaccard_join, "_search", search_spy)
    docs = make_documents_df(
        spark,
        [(doc_id, f"{generate_text(1, 90)} end{doc_id}") for doc_id in range(400)],
    )
    assert to_multiset(drop_near_duplicates(docs), "doc_id") == {(0,): 1}
    assert candidate_counts == [39, 0]


def test_handles_edge_case_rows(odd_docs, no_docs):
    assert to_multiset(near_duplicates(odd_docs)) == expected_groups(EDGE_CASE_ROWS)
    assert near_duplicates(no_docs).isEmpty()


def test_drop_near_duplicates_keeps_one_row_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert to_multiset(deduplicated_df, "doc_id") == {
        (row[0],): 1 for row in EDGE_CASE_ROWS if row[0] not in (2, None)
    }


SETS = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)), min_size=1
)


@settings(deadline=None, database=None)
@given(SETS, SETS, st.integers(1, 100))
def test_trie_search_matches_brute_force(indexed_sets, probe_sets, threshold_pct):
    def sum_weights(tokens):
        return sum(token % 3 + 1 for token in tokens)

    def pack_sets(sets):
        tokens = np.concatenate([sorted(token_set) for token_set, _ in sets])
        sizes = np.array(
            [sum_weights(token_set) + num_unique for token_set, num_unique in sets]
        )
        return Sets(
            tokens,
            tokens % 3 + 1,
            sizes_to_offsets([len(token_set) for token_set, _ in sets]),
            sizes,
        )

    batches = SetTrie(pack_sets(indexed_sets)).similar(
        pack_sets(probe_sets), threshold_pct
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (i, j)
        for i, (a, num_unique_a) in enumerate(indexed_sets)
        for j, (b, num_unique_b) in enumerate(probe_sets)
        if 100 * sum_weights(a & b)
        >= threshold_pct * (sum_weights(a | b) + num_unique_a + num_unique_b)
    ]
