"""Exact Jaccard similarity self-join of word-shingle sets, using prefix filtering and tries.

Two sets can be similar only if their *prefixes* (their rarest tokens) overlap. Sets with similar
prefixes are grouped into chunks of bounded size. Each chunk is indexed as a trie and probed by its
own sets and by those of chunks that share a prefix token with it. A set is therefore shuffled once
per candidate chunk rather than once per token or matching set, and pairs are never shuffled.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    pmod,
    shiftright,
    size,
    struct,
    xxhash64,
)

from plumbline.llm.arrays import flat_values, sizes_to_offsets
from plumbline.llm.components import (
    LINKS_SCHEMA,
    TileLinks,
    assign_components,
    find_component_roots,
)
from plumbline.llm.set_trie import Sets, SetTrie
from plumbline.llm.shingle_sets import BAND_SHIFT, build_shingle_sets
from plumbline.llm.tables import materialise_and_clean_shuffle, shuffle_partitions
from plumbline.sources.workspace import scratch_area

SETS_PER_CHUNK = 1024
TOKENS_PER_CHUNK = 1 << 18
CHUNKS_PER_BATCH = 2

JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 3, 2)),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY 1, 2
), links AS (
    SELECT c.doc_id, c.other
    FROM common c JOIN sizes a ON a.doc_id = c.doc_id JOIN sizes b ON b.doc_id = c.other
    WHERE 100 * c.n >= 75 * (a.n + b.n - c.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT l.doc_id, r.other FROM links l JOIN reached r ON l.other = r.doc_id
)
SELECT r.doc_id, s.n AS n_shingles,
    (SELECT count(*) FROM links l WHERE l.doc_id = r.doc_id) AS n_links,
    min(other) AS component_id, r.doc_id = min(other) AS kept
FROM reached r JOIN sizes s ON s.doc_id = r.doc_id GROUP BY r.doc_id, s.n
"""


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75, count_links: bool = True
) -> DataFrame:
    """Group documents whose `width`-word shingle sets have Jaccard similarity >= `percent`%.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than `width` words is
    one shingle; a null or blank text has no shingles or links. Returns one row per input row,
    including duplicates: `doc_id`, `n_shingles`, `n_links` (number of directly linked rows),
    `component_id` (smallest id in the connected component) and `kept` (whether the row has that
    id). A null id never counts as the smallest. Other columns are ignored.

    Counting links among n distinct near duplicates is O(n^2). With `count_links=False` the groups
    are the same, but sets known to be connected are not compared and `n_links` is omitted.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    with scratch_area(docs.sparkSession) as area:
        members, nodes, shared_tokens = build_shingle_sets(docs, width, area)
        sets = _assign_chunks(
            _with_prefixes(shared_tokens.join(nodes, "node"), percent), area
        )
        if not count_links and not sets.filter("parts > 1").isEmpty():
            sets = _assign_chunks(_regroup_large_families(sets, percent, area), area)
        known_links = sets.filter("is_connected").selectExpr(
            "node", "family AS other", "0L AS links"
        )
        links = _search(sets, _candidate_chunk_pairs(sets, area), percent, area).union(
            known_links
        )
        groups = assign_components(members, "doc_id", nodes, links)
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the smallest id in each `near_duplicates` group, with all its columns.

    Rows that share a `doc_id` are deduplicated, keeping the first when ordered by text. Rows with
    a null id cannot be identified and are dropped.
    """
    kept_ids = (
        near_duplicates(docs, width, percent, count_links=False)
        .filter("kept")
        .select("doc_id")
    )
    nested_docs = docs.select("doc_id", struct("*").alias("document"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("document.text")
    )
    deduplicated = nested_docs.withColumn("place", row_number).filter("place = 1")
    return deduplicated.join(kept_ids, "doc_id", "left_semi").select("document.*")


def _with_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Add each set's `prefix` length and `family`, a blocking key near duplicates tend to share.

    For two sets to be similar, at least `percent`% of each must lie at or after their first shared
    token. Sets with no qualifying token cannot match and are dropped. The family is the smallest
    token in the prefix's highest frequency band.
    """
    min_overlap_scaled = col("n_shingles") * percent
    prefix_length = size(
        F.filter(
            "remaining", lambda weight: weight.cast("long") * 100 >= min_overlap_scaled
        )
    )
    band = shiftright(element_at("tokens", col("prefix")), BAND_SHIFT)
    family = array_min(
        F.filter("tokens", lambda token: shiftright(token, BAND_SHIFT) == band)
    )
    candidates = (
        sets.withColumn("prefix", prefix_length)
        .filter("prefix > 0")
        .drop("remaining", "first_id")
    )
    return candidates.withColumns({"family": family, "is_connected": lit(False)})


def _load() -> Column:
    """Return an aggregate expression for the size of a group of sets, measured in chunks."""
    return greatest(
        count("*") / SETS_PER_CHUNK, F.sum(size("tokens")) / TOKENS_PER_CHUNK
    )


def _assign_chunks(sets: DataFrame, area: str) -> DataFrame:
    """Salt each family into `parts` buckets based on its size. A `chunk` is one (family, part)."""
    sets = materialise_and_clean_shuffle(sets, area)
    part_counts = materialise_and_clean_shuffle(
        sets.groupBy("family").agg(ceil(_load()).alias("parts")), area
    )
    salted = sets.join(part_counts, "family").withColumn("part", pmod("node", "parts"))
    return materialise_and_clean_shuffle(
        salted.withColumn("chunk", xxhash64("family", "part")), area
    )


def _regroup_large_families(sets: DataFrame, percent: int, area: str) -> DataFrame:
    """Compare each large family's parts along a binary tree, making each component a new family."""
    large_families = sets.filter("parts > 1")
    parent_chunk = xxhash64("family", expr("part div 2")).alias("host")
    chunk_pairs = (
        large_families.groupBy(parent_chunk, "chunk")
        .agg(_load().alias("load"))
        .filter("host != chunk")
    )
    roots = find_component_roots(
        _search(large_families, chunk_pairs, percent, area), area
    )
    connected_nodes = roots.union(roots.selectExpr("root AS node", "root").distinct())
    return (
        sets.join(connected_nodes, "node", "left")
        .withColumns(
            {"family": coalesce("root", "family"), "is_connected": isnotnull("root")}
        )
        .drop("root", "parts", "part", "chunk")
    )


def _candidate_chunk_pairs(sets: DataFrame, area: str) -> DataFrame:
    """Return (host, chunk, load) for each pair of chunks that share a prefix token.

    The larger chunk is the build side, `host`. Families are paired first, so the join never pairs
    chunks within a family that is already connected.
    """
    prefix_token = explode(F.slice("tokens", 1, col("prefix"))).alias("token")
    chunk_loads = sets.groupBy("chunk").agg(_load().alias("load"))
    postings = (
        sets.select("family", "is_connected", "chunk", prefix_token)
        .distinct()
        .join(chunk_loads, "chunk")
    )
    postings = materialise_and_clean_shuffle(postings, area)
    build_chunks = postings.selectExpr(
        "token", "family AS kin", "chunk AS host", "load AS host_load"
    )
    return (
        postings.join(build_chunks.select("token", "kin").distinct(), "token")
        .filter("family != kin OR NOT is_connected")
        .join(build_chunks, ["token", "kin"])
        .filter("load < host_load OR load = host_load AND chunk < host")
        .select("host", "chunk", "load")
        .distinct()
    )


def _search(sets: DataFrame, meetings: DataFrame, percent: int, area: str) -> DataFrame:
    """Find links within each chunk and across the chunk pairs in `meetings`, in bounded batches."""
    preceding_load = F.sum("load").over(
        Window.partitionBy("host").orderBy("chunk")
    ) - col("load")
    probe_chunks = meetings.select(
        "host", floor(preceding_load / CHUNKS_PER_BATCH).alias("turn"), "chunk"
    )
    multi_set_chunks = sets.groupBy("chunk").count().filter("count > 1")
    comparisons = probe_chunks.union(
        multi_set_chunks.selectExpr("chunk AS host", "0L AS turn", "chunk")
    )
    tiles = comparisons.withColumn("chunk", explode(array("host", "chunk"))).distinct()
    rows = sets.select("chunk", "node", "copies", "n_shingles", "tokens", "weights")
    return (
        rows.join(materialise_and_clean_shuffle(tiles, area), "chunk")
        .repartition(shuffle_partitions(sets.sparkSession), "host", "turn")
        .groupBy("host", "turn")
        .applyInArrow(lambda tile: _search_tile(tile, percent), LINKS_SCHEMA)
    )


def _search_tile(tile: pa.Table, percent: int) -> pa.Table:
    nodes = tile["node"].to_numpy()
    offsets = sizes_to_offsets(pc.list_value_length(tile["tokens"]).to_numpy())
    tokens = flat_values(tile["tokens"])
    weights = flat_values(tile["weights"])
    sets = Sets(tokens, weights, offsets, tile["n_shingles"].to_numpy())
    is_other_chunk = tile["chunk"].to_numpy() != tile["host"].to_numpy()
    build_rows = np.flatnonzero(~is_other_chunk)
    probe_rows = np.flatnonzero(is_other_chunk | (tile["turn"].to_numpy() == 0))

    links = TileLinks(nodes, tile["copies"].to_numpy())
    if not len(build_rows):
        return links.found()
    for left, right in SetTrie(sets.take(build_rows)).similar(
        sets.take(probe_rows), percent
    ):
        left, right = build_rows[left], probe_rows[right]
        is_canonical_pair = is_other_chunk[right] | (left < right)
        links.add(left[is_canonical_pair], right[is_canonical_pair])
    return links.found()
