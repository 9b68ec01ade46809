"""Test the product-quantised index against a brute-force pairwise comparison."""

import math
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from plumbline.llm.components import find_component_roots
from plumbline.llm.embedding_dedup import (
    COSINE_GROUPS_SQL,
    IndexSettings,
    find_embedding_duplicates,
)
from plumbline.llm.quantizer import Quantizer
from plumbline.sources.tables import create_local_df
from tests.llm.corpora import (
    to_multiset,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, index_by_key, to_sorted_tuples

SCHEMA = "vec_id long, embedding array<float>"


def normalize_vectors(vectors):
    vectors = np.asarray(vectors, float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def table(spark, vectors):
    return create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)


def recall(spark, vectors):
    """Return the fraction of true links found, asserting that no vector exceeds its true link count."""
    vectors = vectors.astype(np.float32)
    expected_counts = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ).sum(axis=1) - 1
    rows_by_id = index_by_key(
        find_embedding_duplicates(table(spark, vectors)), "vec_id"
    )
    actual_counts = np.array(
        [rows_by_id[vec_id].n_links for vec_id in range(len(vectors))]
    )
    assert (actual_counts <= expected_counts).all()
    return actual_counts.sum() / expected_counts.sum()


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(3000, 64)))
    above = make_vectors_at_cosine(rng, base[:500], 0.901)
    below = make_vectors_at_cosine(rng, base[500:1000], 0.899)
    assert recall(spark, np.concatenate([base, above, below])) >= 0.98


def test_tiling_skewed_inverted_list_counts_each_link_once(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(120, 10)))
    cluster = make_vectors_at_cosine(rng, np.repeat(base[:1], 100, axis=0), 0.95)
    vectors = np.concatenate([base, cluster, cluster[:20], 3 * base[:30]]).astype(
        np.float32
    )
    result_df = find_embedding_duplicates(
        table(spark, vectors), settings=IndexSettings(tile_members=8, tile_queries=64)
    )
    assert to_sorted_tuples(result_df) == find_connected_components(
        range(len(vectors)),
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9,
    )
    with duckdb.connect() as connection:
        connection.register("embeddings", table(spark, vectors).toArrow())
        assert_same_rows(result_df, pa.table(connection.sql(COSINE_GROUPS_SQL)))


@pytest.mark.parametrize("closeness", [0.999, 0.95])
def test_finds_links_within_large_dense_cluster(spark, closeness):
    rng = np.random.default_rng(4)
    base = normalize_vectors(rng.normal(size=(2400, 32)))
    cluster = make_vectors_at_cosine(rng, np.repeat(base[:1], 1200, axis=0), closeness)
    assert recall(spark, np.concatenate([base, cluster])) >= 0.99


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.nan],
        [math.inf, 1],
    ]
    valid_rows = [
        (20, [1, 0]),
        (20, [1, 0]),
        (None, [3e38, 1]),
        (21, [1e-40, 0]),
        (22, [1, 0, 0]),
    ]
    df = with_conflicting_columns(
        create_local_df(spark, [*enumerate(invalid_vectors), *valid_rows], SCHEMA)
    )
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 22)
    ]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 20, None, 21)]
    assert to_multiset(find_embedding_duplicates(df)) == Counter(expected)
    assert find_embedding_duplicates(df.limit(0)).isEmpty()


def test_lookup_table_distances_match_decoded_vector_distances():
    vectors = normalize_vectors(np.random.default_rng(2).normal(size=(600, 10)))
    quantizer = Quantizer.fit(vectors, lists=4, width=4, seed=0)
    codes, errors = quantizer.encode(vectors, np.full(600, 2))
    subvectors = [
        codebook[code] for codebook, code in zip(quantizer.codebooks, codes.T)
    ]
    decoded = np.hstack(subvectors)[:, :10] + quantizer.centroids[2]
    assert errors == approx(np.linalg.norm(vectors - decoded, axis=1), abs=1e-5)
    expected = np.square(decoded[:, None] - vectors[:5]).sum(axis=2)
    assert quantizer.distances(codes, 2, vectors[:5]) == approx(expected, abs=1e-4)


def test_long_chain_forms_one_connected_component(spark):
    chain = np.random.default_rng(3).permutation(40).tolist()
    edges_df = create_local_df(
        spark, [*zip(chain, chain[1:]), (50, 60), (70, 70)], "node long, other long"
    )
    assert to_sorted_tuples(find_component_roots(edges_df)) == [
        *((node, 0) for node in range(1, 40)),
        (60, 50),
    ]
