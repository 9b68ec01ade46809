"""Build each document's word-shingle set, reduced to shared tokens in one global order.

Identical sets are deduplicated into one node. A single shuffle of (shingle, node) postings finds
the nodes that contain each shingle:

- A shingle unique to one node cannot contribute to an overlap. It only counts towards node size.
- Shingles that occur in exactly the same nodes are merged into one *token*, weighted by count.
- The most frequent shingles remain separate tokens and are salted to avoid skew.

Weighted token overlap equals shingle overlap, with shingles identified by 64-bit hashes. A token's
upper bits hold its frequency band, so sorting tokens orders them from rare to common.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from plumbline.llm.arrays import (
    to_list_array,
    combine,
    sizes_to_offsets,
    row_sums,
    offsets_to_row_indices,
    runs,
    splitmix64,
    concat_ranges,
)
from plumbline.llm.components import deduplicate_nodes
from plumbline.llm.tables import (
    deliver,
    partition_by_hash,
    materialise_and_clean_shuffle,
    shuffle_partitions,
)
from plumbline.llm.text import blocks, hash_strings, split_words, text_or_empty

BAND_SHIFT = 57
POSTINGS_PER_BUCKET = 2_000_000
MAX_HOT_KEYS = 1 << 18
MIN_HOT_COUNT = 256
_NO_WORD = np.uint64(0)


class ShingleSets(NamedTuple):
    """`members` maps rows to nodes, `nodes` describes them, and `shared` lists their tokens."""

    members: DataFrame
    nodes: DataFrame
    shared: DataFrame


def build_shingle_sets(docs: DataFrame, width: int, area: str) -> ShingleSets:
    """Build the sets in two passes: fingerprint them and detect hot shingles, then compare them."""
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    profile_df = materialise_and_clean_shuffle(_profile_shingles(texts, width))
    members = profile_df.where("shingle IS NULL").selectExpr(
        "doc_id", "n AS n_shingles", "node"
    )
    nodes = materialise_and_clean_shuffle(
        deduplicate_nodes(members, "doc_id", "n_shingles"), area
    )
    n_rows, n_postings = members.selectExpr(
        "count(*)", "coalesce(sum(n_shingles), 0)"
    ).first()
    repeated_shingles = profile_df.where("shingle IS NOT NULL").groupBy("shingle")
    hot_shingles = _broadcast_hot_keys(
        repeated_shingles.agg(F.sum("n").alias("n")), "n", n_postings, ["shingle", "n"]
    )
    hot_nodes = _broadcast_hot_keys(
        nodes.fillna({"first_id": 0}), "copies", n_rows, ["node", "first_id"]
    )
    min_buckets = min(shuffle_partitions(spark), n_postings // 100_000 + 1)
    n_buckets = max(math.ceil(n_postings / POSTINGS_PER_BUCKET), min_buckets)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_index, _ = hot_shingles.value
        for block in blocks(batches):
            shingles, offsets = _extract_shingles(block["text"], width)
            node_ids = _nodes(shingles, offsets)
            is_redundant = _is_redundant_copy(
                node_ids, block["doc_id"].fill_null(0).to_numpy(), *hot_nodes.value
            )
            shingle, node = _build_postings(
                shingles, offsets, node_ids, np.flatnonzero(~is_redundant)
            )
            partition_key = np.where(
                hot_index.get_indexer(shingle) < 0, shingle, node + shingle
            )
            yield partition_by_hash(
                partition_key, n_buckets, shingle=shingle, node=node
            )

    def build_tokens(shingle: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        node, token, weight = _postings_to_tokens(shingle, node, *hot_shingles.value)
        return partition_by_hash(node, n_buckets, node=node, token=token, weight=weight)

    postings_df = texts.mapInArrow(
        emit_postings, "bucket int, shingle array<long>, node array<long>"
    )
    schema = "bucket int, node array<long>, token array<long>, weight array<int>"
    tokens_df = deliver(postings_df, n_buckets, build_tokens, schema)
    schema = "node long, tokens array<long>, weights array<int>, remaining array<int>"
    return ShingleSets(
        members, nodes, deliver(tokens_df, n_buckets, _build_token_lists, schema)
    )


def _extract_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, with offsets.

    A text with fewer than `width` words yields one shingle, or none if it has no words.
    """
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    starts = sizes_to_offsets(lengths + width - 1)
    padded = np.full(starts[-1] + width - 1, _NO_WORD)
    padded[concat_ranges(starts[:-1], lengths)] = hash_strings(words.distinct)[
        words.codes
    ]
    shingles = padded[: starts[-1]]
    for shift in range(1, width):
        shingles = combine(shingles, padded[shift : shift + starts[-1]])

    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = shingles.view(np.int64)[concat_ranges(starts[:-1], counts)]
    offsets = sizes_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    first_indices = runs(offsets_to_row_indices(offsets), shingles)[:-1]
    return shingles[first_indices], np.searchsorted(first_indices, offsets)


def _nodes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return row_sums(splitmix64(shingles), offsets).view(np.int64)


def _build_postings(
    shingles: np.ndarray, offsets: np.ndarray, nodes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (shingle, node) postings for each distinct set among the given rows of a block."""
    rows = rows[np.unique(nodes[rows], return_index=True)[1]]
    sizes = np.diff(offsets)[rows]
    return shingles[concat_ranges(offsets[rows], sizes)], np.repeat(nodes[rows], sizes)


def _is_redundant_copy(
    nodes: np.ndarray, doc_ids: np.ndarray, hot_nodes: pd.Index, first_ids: np.ndarray
) -> np.ndarray:
    """Flag all but the first copy of heavily duplicated sets, so not every block emits them."""
    hot_positions = hot_nodes.get_indexer(nodes)
    is_redundant = hot_positions >= 0
    is_redundant[is_redundant] = (
        doc_ids[is_redundant] != first_ids[hot_positions[is_redundant]]
    )
    return is_redundant


def _profile_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return a row per text with its node and size, plus one per shingle repeated in a block."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "node", "shingle", "n"]
        for block in blocks(batches):
            shingles, offsets = _extract_shingles(block["text"], width)
            sizes = np.diff(offsets)
            node_ids = _nodes(shingles, offsets)
            nodes = pa.array(node_ids, mask=sizes == 0)
            nulls = pa.nulls(len(sizes), pa.int64())
            yield pa.record_batch([block["doc_id"], nodes, nulls, sizes], names)

            posting_shingles, _ = _build_postings(
                shingles, offsets, node_ids, np.arange(len(node_ids))
            )
            shingles, counts = np.unique(posting_shingles, return_counts=True)
            is_repeated = counts > 1
            nulls = pa.nulls(is_repeated.sum(), pa.int64())
            yield pa.record_batch(
                [nulls, nulls, shingles[is_repeated], counts[is_repeated]], names
            )

    return texts.mapInArrow(
        profile_batches, "doc_id long, node long, shingle long, n long"
    )


def _broadcast_hot_keys(
    counts_df: DataFrame, count: str, total: int, columns: list[str]
) -> Broadcast:
    """Broadcast the key and value of rows with a high `count`. This affects only routing.

    The counts sum to at most `total`, so at most `MAX_HOT_KEYS` rows meet the threshold.
    """
    threshold = max(MIN_HOT_COUNT, math.ceil(total / MAX_HOT_KEYS))
    keys, values = (
        counts_df.where(col(count) >= threshold).select(columns).toArrow().columns
    )
    lookup = pd.Index(keys.to_numpy()), values.to_numpy()
    return counts_df.sparkSession.sparkContext.broadcast(lookup)


def _postings_to_tokens(
    shingle: np.ndarray,
    node: np.ndarray,
    hot_shingles: pd.Index,
    hot_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert one bucket's postings to (node, token, weight) arrays."""
    is_hot = hot_shingles.get_indexer(shingle) >= 0
    order = np.argsort(shingle)
    counts = np.diff(runs(shingle[order]))
    order = order[np.repeat(counts > 1, counts) | is_hot[order]]
    order = order[np.lexsort((node[order], shingle[order]))]
    order = order[runs(shingle[order], node[order])[:-1]]
    shingle, node = shingle[order], node[order]

    offsets = runs(shingle)
    node_counts = np.diff(offsets)
    shingle = shingle[offsets[:-1]]
    fingerprints = row_sums(splitmix64(node), offsets)
    counts = node_counts.copy()
    hot_positions = hot_shingles.get_indexer(shingle)
    is_hot = hot_positions >= 0
    fingerprints[is_hot], counts[is_hot] = (
        shingle[is_hot],
        hot_counts[hot_positions[is_hot]],
    )
    bands = np.log2(counts).astype(np.uint64)
    token = (bands << BAND_SHIFT | fingerprints >> (64 - BAND_SHIFT)).view(np.int64)
    is_shared = np.repeat(counts > 1, node_counts)
    node = node[is_shared]
    token = np.repeat(token, node_counts)[is_shared]
    return _sum_token_weights(node, token, np.ones(len(node), np.int32))


def _build_token_lists(
    node: np.ndarray, token: np.ndarray, weight: np.ndarray
) -> pa.RecordBatch:
    """Return each node's sorted tokens, their weights, and the suffix sums of those weights."""
    node, token, weight = _sum_token_weights(node, token, weight)
    offsets = runs(node)
    prefix_sums = sizes_to_offsets(weight)
    remaining = np.repeat(prefix_sums[offsets[1:]], np.diff(offsets)) - prefix_sums[:-1]
    lists = [
        to_list_array(values, offsets)
        for values in (token, weight, remaining.astype(np.int32))
    ]
    return pa.record_batch(
        [node[offsets[:-1]], *lists], ["node", "tokens", "weights", "remaining"]
    )


def _sum_token_weights(
    node: np.ndarray, token: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((token, node))
    offsets = runs(node[order], token[order])
    first_indices = order[offsets[:-1]]
    return node[first_indices], token[first_indices], row_sums(weight[order], offsets)
