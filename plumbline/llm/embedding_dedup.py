"""Near-duplicate embedding search using an inverted file with product quantisation (IVF-PQ).

Each distinct vector is indexed in its nearest inverted list and probes its few nearest lists.
Lookup-table distances select candidates, which are verified by exact cosine similarity. Candidate
selection allows for each code's quantisation error, so a link is missed only if neither vector
probes the other's list. The probe count is tuned by brute force on a sample to make this rare.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from plumbline.functions.columns import typed_literal
from plumbline.llm.arrays import to_list_array, flat_values, combine_chunks
from plumbline.llm.components import (
    LINKS_SCHEMA,
    TileLinks,
    deduplicate_nodes,
    assign_components,
)
from plumbline.llm.quantizer import Quantizer
from plumbline.llm.sampling import sample_by_lowest_hash
from plumbline.llm.tables import materialise_and_clean_shuffle
from plumbline.llm.text import to_utf8
from plumbline.sources.tables import create_local_df
from plumbline.sources.workspace import scratch_area

QUERIES_PER_STEP = 256
RECALL_SAMPLE = 2048
_ROUNDING_TOLERANCE = 1e-4

COSINE_GROUPS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) END >= 0.9
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT l.vec_id, r.other FROM links l JOIN reached r ON l.other = r.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached r GROUP BY vec_id
"""


@dataclass(frozen=True)
class IndexSettings:
    """Settings for an index of sqrt(n) lists, up to `max_lists`, fit on up to `max_sample` vectors.

    All vectors are indexed and searched, with enough probes to reach the target `recall` even at
    the threshold. Each list is searched in tiles of about `tile_members` indexed vectors by
    `tile_queries` queries, so a skewed list is spread over many tasks.
    """

    recall: float = 0.995
    subspace_width: int = 4
    max_lists: int = 8192
    max_sample: int = 131_072
    tile_members: int = 1024
    tile_queries: int = 4096
    seed: int = 0


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Group (vec_id, embedding) rows with double-precision cosine similarity >= `threshold`.

    Returns one row per input row, including duplicates: `vec_id`, `n_links` (number of directly
    linked rows), `component_id` (smallest id in the connected component) and `kept` (whether the
    row has that id). Vectors that are null, empty, all zero or contain non-finite values have no
    links, and vectors of different dimensions are never linked. A null id never counts as the
    smallest. Other columns are ignored.
    """
    vector = col("embedding")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    members = vectors.select(
        "vec_id", vector, when(is_valid, xxhash64(vector)).alias("node")
    )
    with scratch_area(vectors.sparkSession) as area:
        nodes = materialise_and_clean_shuffle(
            deduplicate_nodes(members, "vec_id", "embedding"), area
        )
        dim_counts = nodes.groupBy(size(vector)).count().filter("count > 1").collect()
        links = [
            _links(nodes.filter(size(vector) == dim), count, threshold, settings, area)
            for dim, count in dim_counts
        ]
        empty_links = create_local_df(vectors.sparkSession, [], LINKS_SCHEMA)
        links = reduce(DataFrame.unionByName, links, empty_links)
        return assign_components(members.drop("embedding"), "vec_id", nodes, links)


def _links(
    nodes: DataFrame,
    n_vectors: int,
    threshold: float,
    settings: IndexSettings,
    area: str,
) -> DataFrame:
    """Index `n_vectors` distinct vectors of the same dimension and return their links."""
    quantizer, n_probes = _fit_quantizer(nodes, n_vectors, threshold, settings)
    broadcast_quantizer = nodes.sparkSession.sparkContext.broadcast(tuple(quantizer))

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, Quantizer(*broadcast_quantizer.value), threshold)

    indexed = materialise_and_clean_shuffle(
        _with_index_columns(nodes.drop("first_id"), broadcast_quantizer, n_probes), area
    )
    tiles = _assign_tiles(indexed, settings).groupBy(
        "list_no", "member_part", "query_part"
    )
    return tiles.applyInArrow(search, LINKS_SCHEMA)


def _fit_quantizer(
    nodes: DataFrame, n_vectors: int, threshold: float, settings: IndexSettings
) -> tuple[Quantizer, int]:
    n_lists = min(math.isqrt(n_vectors), settings.max_lists)
    sample_size = min(max(64 * n_lists, 4096), settings.max_sample)
    sample = _unit_vectors(
        sample_by_lowest_hash(nodes, col("node"), sample_size).toArrow().sort_by("node")
    )
    quantizer = Quantizer.fit(
        sample,
        n_lists,
        settings.subspace_width,
        settings.seed,
        _cosine_to_distance(threshold),
    )
    return quantizer, quantizer.sufficient_probes(
        sample[:RECALL_SAMPLE], threshold, settings.recall
    )


def _cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * cosine)


def _with_index_columns(
    nodes: DataFrame, broadcast_quantizer: Broadcast, n_probes: int
) -> DataFrame:
    """Add each vector's `probes`, its `code` in the nearest list, and the quantisation `error`."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantizer = Quantizer(*broadcast_quantizer.value)
        for batch in batches:
            unit_vectors = _unit_vectors(batch)
            probed_lists = quantizer.probes(unit_vectors, n_probes)
            codes, errors = quantizer.encode(unit_vectors, probed_lists[:, 0])
            index_columns = {
                "probes": to_list_array(
                    probed_lists.ravel(),
                    np.arange(len(probed_lists) + 1) * probed_lists.shape[1],
                ),
                "code": pa.array(map(bytes, codes), pa.binary()),
                "error": errors,
            }
            yield pa.record_batch(
                [*batch.columns, *index_columns.values()],
                [*batch.column_names, *index_columns],
            )

    schema = f"{nodes.schema.toDDL()}, probes array<int>, code binary, error float"
    return nodes.mapInArrow(encode, schema)


def _assign_tiles(indexed: DataFrame, settings: IndexSettings) -> DataFrame:
    """Salt each list into a grid of tiles, so each (member, query) pair falls in exactly one."""
    probe_rows = indexed.select("*", posexplode("probes").alias("rank", "list_no"))
    list_sizes = (
        probe_rows.groupBy("list_no")
        .agg(count_if(col("rank") == 0), F.count("*"))
        .collect()
    )
    part_counts = np.zeros((2, max(row.list_no for row in list_sizes) + 1), int)
    for list_no, members, queries in list_sizes:
        part_counts[0, list_no] = math.ceil(members / settings.tile_members)
        part_counts[1, list_no] = math.ceil(queries / settings.tile_queries)
    n_member_parts, n_query_parts = (
        typed_literal(counts, "array<int>")[col("list_no")]
        for counts in part_counts.tolist()
    )

    def assign_part(n_parts: Column) -> Column:
        return pmod("node", n_parts).cast("int")

    def explode_parts(n_parts: Column) -> Column:
        return explode(sequence(lit(0), n_parts - 1))

    members = probe_rows.filter("rank = 0").withColumns(
        {"is_member": lit(True), "member_part": assign_part(n_member_parts)}
    )
    queries = probe_rows.filter(n_member_parts > 0).withColumns(
        {
            "is_member": lit(False),
            "query_part": assign_part(n_query_parts),
            "probes": F.slice("probes", 1, 1),
        }
    )
    return members.withColumn("query_part", explode_parts(n_query_parts)).unionByName(
        queries.drop("code", "error").withColumn(
            "member_part", explode_parts(n_member_parts)
        ),
        allowMissingColumns=True,
    )


def _search_tile(tile: pa.Table, quantizer: Quantizer, threshold: float) -> pa.Table:
    nodes = tile["node"].to_numpy()
    is_member = tile["is_member"].to_numpy()
    links = TileLinks(nodes, tile["copies"].to_numpy())
    members = np.flatnonzero(is_member)
    queries = np.flatnonzero(~is_member)
    if not len(members):
        return links.found()
    unit_vectors = _unit_vectors(tile)
    index_entries = tile.select(["code", "error", "probes"]).take(members)
    codes = to_utf8(combine_chunks(index_entries["code"]))[0].reshape(len(members), -1)
    member_probes = flat_values(index_entries["probes"]).reshape(len(members), -1)
    query_nearest_lists = flat_values(tile["probes"].take(queries))
    radius = _cosine_to_distance(threshold)
    max_squared_distances = (
        np.square(radius + index_entries["error"].to_numpy())[:, None]
        + _ROUNDING_TOLERANCE
    )

    for start in range(0, len(queries), QUERIES_PER_STEP):
        query_batch = queries[start : start + QUERIES_PER_STEP]
        is_candidate = (
            quantizer.distances(
                codes, tile["list_no"][0].as_py(), unit_vectors[query_batch]
            )
            <= max_squared_distances
        )
        is_candidate &= nodes[members, None] != nodes[query_batch]
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        left, right = members[rows], query_batch[columns]
        is_linked = is_candidate[np.ix_(rows, columns)] & (
            unit_vectors[left] @ unit_vectors[right].T >= threshold
        )
        # Deduplicate pairs found in both directions: keep the one whose query is the smaller node.
        is_bidirectional = (
            member_probes[rows, :, None] == query_nearest_lists[start + columns]
        ).any(axis=1)
        is_linked &= ~is_bidirectional | (nodes[left, None] > nodes[right])
        rows, columns = np.nonzero(is_linked)
        links.add(left[rows], right[columns])
    return links.found()


def _unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = flat_values(rows["embedding"]).reshape(len(rows), -1).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
