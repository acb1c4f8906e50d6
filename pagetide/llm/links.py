"""Aggregate tile comparisons into one row per item, for similarity joins with too many pairs to materialize.

Exact duplicates are first collapsed into a single *node*. Each task compares two tiles of nodes and emits *link stats*:
per node, the number of links found and one node that they connect it to. Tasks never emit the matching pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.staging import Stage
from pagetide.operators.graph import connected_components
from pagetide.operators.keyed import remap_ids

LINK_STATS_SCHEMA = "node long, root long, links long, weakest double"
EDGES_PER_CONTRACTION = 2**20


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run vectorized union-find in place. On entry and exit, every element points directly to its set's minimum."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


class LinkAccumulator:
    """Accumulates link stats for a task's nodes, each of which represents ``copies`` exact duplicates."""

    def __init__(self, nodes: pa.Table):
        self.nodes = nodes["node"].to_numpy()
        self.copies = nodes["copies"].to_numpy()
        self.links = np.zeros(len(nodes), np.int64)
        self.weakest = np.ones(len(nodes))
        self.roots = np.arange(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray, similarity: np.ndarray) -> None:
        """Record links between the given row indices. Each link must be added only once."""
        for src, dst in ((left, right), (right, left)):
            np.add.at(self.links, src, self.copies[dst])
            np.minimum.at(self.weakest, src, similarity)
        _union_sets(self.roots, left, right)

    def table(self) -> pa.Table:
        min_ids = self.nodes.copy()
        np.minimum.at(min_ids, self.roots, self.nodes)
        columns = {
            "node": self.nodes,
            "root": min_ids[self.roots],
            "links": self.links,
            "weakest": self.weakest,
        }
        return pa.table(
            {name: values[self.links > 0] for name, values in columns.items()}
        )


def collapse_exact_duplicates(records: DataFrame) -> DataFrame:
    """Return one row per non-null ``fingerprint`` with a new ``node`` id, ``copies`` count and minimum ``identity``.

    Other columns must be equal across duplicates. The ids are nondeterministic, so the result must be staged.
    """
    first_values = [
        F.first(name).alias(name)
        for name in records.columns
        if name not in ("identity", "fingerprint")
    ]
    groups = records.filter(F.isnotnull("fingerprint")).groupBy("fingerprint")
    nodes = groups.agg(
        F.min("identity").alias("identity"), F.count("*").alias("copies"), *first_values
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into star graphs rooted at each component's minimum node id, in chunks of bounded size."""

    def build_stars(edges: list[np.ndarray]) -> pa.RecordBatch:
        nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        roots = np.arange(len(nodes))
        _union_sets(roots, *endpoints.reshape(2, -1))
        return pa.record_batch([nodes, nodes[roots]], ["node", "root"])

    buffer = []
    for batch in batches:
        buffer.append(np.vstack([batch["node"], batch["root"]]))
        if sum(edges.shape[1] for edges in buffer) >= EDGES_PER_CONTRACTION:
            yield build_stars(buffer)
            buffer = []
    if buffer:
        yield build_stars(buffer)


def _components(link_stats: DataFrame, stage: Stage) -> DataFrame:
    """Return (node, component). Contract edges within each partition, then iterate only on the edges between stars."""
    edges = link_stats.select("node", "root").hint("rebalance", "root")
    stars = stage(edges.mapInArrow(_contract_edges, "node long, root long"))
    labels = stage(stars.groupBy("node").agg(F.min("root").alias("component")))
    root_edges = stage(
        stars.join(labels, "node")
        .filter("root != component")
        .select("root", "component")
        .distinct()
    )
    if root_edges.isEmpty():
        return labels
    return remap_ids(
        labels,
        "component",
        connected_components(root_edges)
        .select("node", "group_id")
        .toDF("old_id", "new_id"),
    )


def assign_components(
    records: DataFrame, nodes: DataFrame, link_stats: DataFrame, stage: Stage
) -> DataFrame:
    """Return each record's ``identity``, ``n_links`` and ``leader`` (the minimum identity in its connected component).

    Exact duplicates are linked to each other. Records with a null fingerprint have no links.
    """
    links = (
        link_stats.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(_components(link_stats, stage), "node")
    )
    linked = nodes.join(links, "node", "left").filter("copies > 1 OR links > 0")
    linked = stage(
        linked.select(
            "fingerprint",
            "identity",
            F.coalesce("component", "node").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    # Both joins read materialized tables, which lets Spark split the skewed partition of a very large group.
    leaders = stage(linked.groupBy("component").agg(F.min("identity").alias("leader")))
    assignments = linked.join(leaders, "component").select(
        "fingerprint", "n_links", "leader"
    )
    joined = records.filter(F.isnotnull("fingerprint")).join(
        assignments, "fingerprint", "left"
    )
    return joined.unionByName(
        records.filter(F.isnull("fingerprint")), allowMissingColumns=True
    ).select(
        "identity",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("leader", "identity").alias("leader"),
    )
