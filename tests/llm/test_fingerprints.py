"""Test Order MinHash against the exact match probability computed over all k-mer pairs."""

from collections import Counter
from itertools import combinations
from math import comb

from pyspark.sql.functions import col
from pytest import approx

from plumbline.llm.fingerprints import OrderMinHash
from plumbline.sources.tables import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text


def fingerprint_match_probability(text_a, text_b, k):
    def get_kmer_positions(text):
        counts, positions = Counter(), {}
        for position in range(len(text) - k + 1):
            counts[kmer := text[position : position + k]] += 1
            positions[kmer, counts[kmer]] = position
        return positions

    a = get_kmer_positions(text_a)
    b = get_kmer_positions(text_b)
    concordant_pairs = sum(
        (a[x] < a[y]) == (b[x] < b[y]) for x, y in combinations(a.keys() & b.keys(), 2)
    )
    return concordant_pairs / comb(len(a | b), 2)


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    text = generate_text(1, 120, prefix="é")
    half = len(text) // 2
    variants = [
        text,
        text[:-40] + "x" * 40,
        text[half:] + text[:half],
        text + text,
        generate_text(2, 120),
    ]
    minhash = OrderMinHash(slots=2048)
    pairs_df = create_local_df(
        spark, [(text, variant) for variant in variants], "a string, b string"
    )
    fingerprints_df = pairs_df.select(
        "b", minhash.fingerprint("a").alias("x"), minhash.fingerprint("b").alias("y")
    )
    similarities = dict(
        fingerprints_df.select("b", minhash.likeness(col("x"), col("y"))).collect()
    )
    assert similarities == {
        b: approx(fingerprint_match_probability(text, b, minhash.k), abs=0.04)
        for b in variants
    }
    assert similarities[text] == 1


def test_handles_edge_case_rows(odd_docs, no_docs):
    rows = OrderMinHash().with_fingerprints(odd_docs.repartition(3)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {(len(row.fingerprint), row.score) for row in rows} == {(256, "mine")}
    texts = {row.text or "" for row in rows}
    assert len({(row.text or "", row.fingerprint) for row in rows}) == len(texts)
    assert len({row.fingerprint for row in rows}) == len(texts)
    assert OrderMinHash().with_fingerprints(no_docs).collect() == []
