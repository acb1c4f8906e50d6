"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators.keyed import remap_ids
from pagetide.sources.scratch import materialize


def _representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node (``old_id``) to whichever of itself and its neighbours has the lowest seeded hash (``new_id``)."""
    endpoints = F.array(
        *[
            F.struct(
                F.xxhash64(col, F.lit(seed)).alias("order"), F.col(col).alias("node")
            )
            for col in "ab"
        ]
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("old_id"),
        F.array_min(endpoints).alias("choice"),
    )
    return candidates.groupBy("old_id").agg(F.min("choice")["node"].alias("new_id"))


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, group_id, group_size) for each node in a two-column edge list, ignoring self-loops.

    ``group_id`` is the component's smallest node. Each iteration merges nodes into a neighbour and shrinks the graph
    by a constant fraction, regardless of its diameter. Neighbours are only aggregated, never collected into lists.
    """
    edges = materialize(edge_list.toDF("a", "b").filter(F.col("a") != F.col("b")))
    levels = []
    while not levels or not edges.isEmpty():
        id_mapping = materialize(_representatives(edges, seed=len(levels)))
        levels.append(id_mapping)
        contracted = remap_ids(
            remap_ids(edges, "a", id_mapping), "b", id_mapping
        ).filter(F.col("a") != F.col("b"))
        edges = materialize(
            contracted.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
    roots = levels.pop()
    for level in reversed(levels):
        roots = remap_ids(level, "new_id", roots)
    roots = materialize(roots.toDF("node", "root"))
    components = roots.groupBy("root").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    # Materializing both sides of the join lets Spark split the skewed partition of a giant component.
    return roots.join(materialize(components), "root").drop("root")
