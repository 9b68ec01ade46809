"""Connected components of near-duplicate links, computed without materialising all pairs.

Exact duplicates collapse into one *node*, identified by a 64-bit content hash. Tasks compare
bounded tiles of nodes and emit, per node, a link count and one node that it is connected to.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, lit

from plumbline.llm.tables import materialise_and_clean_shuffle
from plumbline.sources.workspace import scratch_area

LINKS_SCHEMA = "node long, other long, links long"


class TileLinks:
    """Link counts and a union-find forest for one tile. A node may appear in several rows."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self._nodes, self._slots = np.unique(nodes, return_inverse=True)
        self._copies = copies
        self._links = np.zeros(len(self._nodes), np.int64)
        self._roots = np.arange(len(self._nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the given rows. Each link must be recorded once across all tiles."""
        endpoints = np.stack([self._slots[left], self._slots[right]])
        np.add.at(self._links, endpoints[0], self._copies[right])
        np.add.at(self._links, endpoints[1], self._copies[left])
        while endpoints.size:
            endpoints = self._roots[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            np.minimum.at(self._roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def found(self) -> pa.Table:
        """Return one `LINKS_SCHEMA` row per linked node."""
        is_linked = self._links > 0
        columns = [self._nodes, self._nodes[self._roots], self._links]
        return pa.table(
            [column[is_linked] for column in columns], ["node", "other", "links"]
        )


def deduplicate_nodes(members: DataFrame, id_col: str, *content_cols: str) -> DataFrame:
    """Return one row per node with its `content_cols`, row count (`copies`) and smallest id."""
    return (
        members.filter("node IS NOT NULL")
        .groupBy("node", *content_cols)
        .agg(count("*").alias("copies"), F.min(id_col).alias("first_id"))
    )


def assign_components(
    members: DataFrame, id_col: str, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Replace each member's `node` column with `n_links`, `component_id` and `kept`.

    Members with a null node have no links. Both sides of every join are materialised, so adaptive
    query execution can split partitions that are skewed by a large node or component.
    """
    with scratch_area(members.sparkSession) as area:
        links = materialise_and_clean_shuffle(links, area)
        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        node_stats = nodes.join(link_counts, "node", "left").join(
            find_component_roots(links, area), "node", "left"
        )
        node_stats = materialise_and_clean_shuffle(
            node_stats.selectExpr(
                "node",
                "first_id",
                "coalesce(root, node) AS root",
                "copies - 1 + coalesce(links, 0) AS n_links",
            ),
            area,
        )
        component_ids = materialise_and_clean_shuffle(
            node_stats.groupBy("root").agg(F.min("first_id").alias("component_id")),
            area,
        )
        labels = materialise_and_clean_shuffle(
            node_stats.join(component_ids, "root").select(
                "node", "n_links", "component_id"
            )
        )
    singletons = members.filter("node IS NULL").withColumns(
        {"n_links": lit(0).cast("long"), "component_id": col(id_col)}
    )
    labelled = members.join(labels, "node").unionByName(singletons).drop("node")
    return labelled.withColumn("kept", equal_null(id_col, "component_id"))


def find_component_roots(links: DataFrame, area: str | None = None) -> DataFrame:
    """Map each non-root `node` to its component's smallest node, `root`, given (node, other) links.

    Alternates large-star and small-star steps (Kiveris et al., 2014), so even a long chain converges
    in a logarithmic number of steps. Each step is materialised to survive executor loss.
    """
    edges = links.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    edges = materialise_and_clean_shuffle(edges.distinct(), area)
    while not _is_star_forest(edges):
        edges = materialise_and_clean_shuffle(
            _small_star(
                materialise_and_clean_shuffle(_large_star(edges, area), area), area
            ),
            area,
        )
    return edges


def _large_star(edges: DataFrame, area: str | None) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges, area).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame, area: str | None) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, area), "node")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _min_neighbours(edges: DataFrame, area: str | None) -> DataFrame:
    return materialise_and_clean_shuffle(
        edges.groupBy("node").agg(F.min("root").alias("lowest")), area
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.selectExpr("posexplode(array(root, node)) AS (is_upper, node)")
    degrees = endpoints.groupBy("node").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("n")
    )
    return degrees.filter("is_upper = 1 AND n > 1").isEmpty()
