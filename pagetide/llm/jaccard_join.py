"""Document self-join on the Jaccard similarity of word n-grams, using an LSH forest (Bawa et al., WWW 2005).

A document's MinHash signature defines one *path* in each of several tries. A path is encoded as an integer, the tree
index followed by one byte per level, so sorted paths represent the tries and a prefix lookup is a range scan. The
search starts with documents that share a full path, verifies them exactly, and estimates recall from the links
(matching pairs) found so far. It shortens the prefix one level at a time until the estimate meets the target recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.llm.batches import to_list_array, as_text, text_slices
from pagetide.llm.columns import row_identity, unique_column_name
from pagetide.llm.links import (
    LINK_STATS_SCHEMA,
    LinkAccumulator,
    assign_components,
    collapse_exact_duplicates,
)
from pagetide.llm.shingles import shingle_hashes
from pagetide.llm.staging import Stage, staging
from pagetide.operators.keyed import union_all
from pagetide.sources.scratch import materialize

DEPTH, LEVEL_BITS, MAX_TREES = 7, 8, 128
# Odd multiplier derived from the golden ratio, used to mix the bits of a 32-bit hash.
HASH_MULTIPLIER = np.uint32(0x9E3779B9)
SHINGLES_PER_STEP = 1024
# A document takes one tile slot per this many shingles, so tiles hold fewer documents when texts are long.
SHINGLES_PER_PLACE = 2048


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters and MinHash path computation.

    Documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.
    Text is split on whitespace and lowercased. ``tile_size`` limits the documents per task and does not affect results.
    """

    threshold: float = 0.8
    words: int = 5
    recall: float = 0.999999
    trees: int = 36
    tile_size: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and 0 < self.trees <= MAX_TREES
            and self.words > 0
        ):
            raise ValueError(f"Settings out of range: {self}")
        if self.miss_chance(self.threshold, 1) > 1 - self.recall:
            raise ValueError("These trees cannot reach the recall at this threshold.")

    def miss_chance(self, similarity: float | Column, depth: int) -> float | Column:
        """Return the probability that a pair does not share a prefix of this depth in any tree."""
        return (1 - similarity**depth) ** self.trees

    def depths(self) -> range:
        """Return the depths to search, from full paths down to where pairs at the threshold meet the target recall."""
        min_depth = max(
            d
            for d in range(1, DEPTH + 1)
            if self.miss_chance(self.threshold, d) <= 1 - self.recall
        )
        return range(DEPTH, min_depth - 1, -1)

    def shingles(self, text: str) -> np.ndarray:
        return shingle_hashes(text, self.words)

    def paths(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the path of each shingle set in each tree."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                0, 2**32, self.trees * DEPTH, np.uint32
            )
            | 1
        )
        minhashes = np.full((len(shingle_sets), len(multipliers)), 2**32 - 1, np.uint32)
        for minhash, shingles in zip(minhashes, shingle_sets):
            values = (shingles >> 32).astype(np.uint32)[:, None]
            for start in range(0, len(values), SHINGLES_PER_STEP):
                np.minimum(
                    minhash,
                    (values[start : start + SHINGLES_PER_STEP] * multipliers).min(
                        axis=0
                    ),
                    out=minhash,
                )
        levels = (
            (minhashes * HASH_MULTIPLIER >> 32 - LEVEL_BITS)
            .astype(np.int64)
            .reshape(-1, self.trees, DEPTH)
        )
        return (levels << LEVEL_BITS * np.arange(DEPTH)).sum(axis=2) | np.arange(
            self.trees
        ) << LEVEL_BITS * DEPTH


def _suffix_bits(depth: int) -> int:
    return LEVEL_BITS * (DEPTH - depth)


def _compute_signatures(docs: DataFrame, forest: LSHForest) -> DataFrame:
    @F.arrow_udf("fingerprint binary, size long, paths array<long>")
    def signature_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in text_slices(batch):
                sets = [forest.shingles(text) for text in texts]
                fingerprints = [
                    xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                    for shingles in sets
                ]
                paths = to_list_array(
                    forest.paths(sets).ravel(), np.full(len(sets), forest.trees)
                )
                columns = [
                    pa.array(fingerprints, pa.binary()),
                    np.fromiter(map(len, sets), np.int64),
                    paths,
                ]
                yield pa.StructArray.from_arrays(
                    columns, ["fingerprint", "size", "paths"]
                )

    return docs.select("identity", signature_udf("text").alias("signature")).select(
        "identity", "signature.*"
    )


def _colliding_leaves(nodes: DataFrame, depth: int, stage: Stage) -> DataFrame:
    """Return the paths that collide on a prefix of this depth, with each bucket's minimum node id as ``leader``."""
    leaves = nodes.select("node", F.explode("paths").alias("path"))
    leaves = leaves.withColumn("prefix", F.shiftright("path", _suffix_bits(depth)))
    buckets = leaves.groupBy("prefix").agg(
        F.min("node").alias("leader"), F.count("*").alias("leaves")
    )
    # Materialize the aggregate before joining so that Spark can split the skewed partition of a hot prefix.
    return leaves.join(stage(buckets.filter("leaves > 1")), "prefix").select(
        "node", "path", "leader"
    )


def _candidates(texts: DataFrame, nodes: DataFrame, leaves: DataFrame) -> DataFrame:
    """Join colliding nodes to their text. A node's ``group`` is its minimum leader, which clusters near-duplicates."""
    grouped = nodes.drop("fingerprint").join(
        leaves.groupBy("node").agg(F.min("leader").alias("group")), "node"
    )
    return (
        texts.join(grouped.hint("shuffle_hash"), "identity")
        .dropDuplicates(["identity"])
        .drop("identity")
    )


def _links_to_leaders(candidates: DataFrame, forest: LSHForest) -> DataFrame:
    """Return link stats for each node that matches its group's leader."""

    @F.arrow_udf("double")
    def jaccard_udf(texts: pa.Array, leader_texts: pa.Array) -> pa.Array:
        leader_texts, similarities = leader_texts.dictionary_encode(), []
        leader_sets = [
            forest.shingles(as_text(text)) for text in leader_texts.dictionary
        ]
        for text, leader_index in zip(texts, leader_texts.indices.to_numpy()):
            node_set = forest.shingles(as_text(text))
            leader_set = leader_sets[leader_index]
            overlap = len(np.intersect1d(node_set, leader_set, assume_unique=True))
            similarities.append(overlap / (len(node_set) + len(leader_set) - overlap))
        return pa.array(similarities, pa.float64())

    pairs = candidates.join(
        candidates.select("node", "text").toDF("group", "leader_text"), "group"
    )
    similarity = jaccard_udf.asNondeterministic()("text", "leader_text").alias(
        "weakest"
    )
    link_stats = pairs.select(
        "node",
        F.col("group").alias("root"),
        F.lit(1).cast("long").alias("links"),
        similarity,
    )
    return link_stats.filter(F.col("weakest") >= forest.threshold)


def _route_nodes(
    node_groups: DataFrame, leaves: DataFrame, forest: LSHForest, stage: Stage
) -> DataFrame:
    """Return each node's ``tile`` and the ``groups`` to compare it with, each with the longest shared prefix depth.

    A group is hash-partitioned into ``parts`` tiles, so a text is shuffled once per candidate tile rather than once
    per candidate or tree. A negative id marks a group that is already connected and needs no internal comparisons.
    """
    num_slots = F.sum(F.ceil(F.col("size") / SHINGLES_PER_PLACE))
    groups = node_groups.groupBy("group").agg(
        F.ceil(num_slots / forest.tile_size).alias("parts")
    )
    leaves = stage(
        leaves.select("node", "path").join(
            node_groups.join(stage(groups), "group").drop("size"), "node"
        )
    )
    prefixes = [
        F.struct(
            F.lit(depth).alias("depth"),
            F.shiftright("path", _suffix_bits(depth)).alias("prefix"),
        )
        for depth in forest.depths()
    ]
    tile = F.struct("group", F.pmod(F.xxhash64("node"), "parts").alias("part")).alias(
        "tile"
    )
    probes = leaves.select("node", tile, "group", "parts", F.inline(F.array(*prefixes)))
    only_node = F.when(F.count("*") == 1, F.min("node")).alias("only_node")
    buckets = probes.groupBy("depth", "prefix", "group", "parts").agg(only_node)
    hits = (
        probes.drop("group", "parts")
        .join(buckets, ["depth", "prefix"])
        .filter("only_node IS DISTINCT FROM node")
    )
    hits = hits.filter((F.col("group") >= 0) | (F.col("group") != F.col("tile.group")))
    max_depths = hits.groupBy("node", "tile", "group", "parts").agg(
        F.max("depth").alias("depth")
    )
    return max_depths.groupBy("node", "tile").agg(
        F.collect_list(F.struct("group", "parts", "depth")).alias("groups")
    )


def _share_prefix(queries: np.ndarray, indexed: np.ndarray, depth: int) -> np.ndarray:
    """Return a boolean matrix of the (query, indexed) row pairs that share a prefix of this depth in any tree."""
    tries = np.sort(indexed, axis=None)
    positions = np.searchsorted(tries, indexed)
    prefixes = tries >> _suffix_bits(depth)
    starts, ends = (
        np.searchsorted(prefixes, queries >> _suffix_bits(depth), side)
        for side in ("left", "right")
    )
    return ((starts[:, None] <= positions) & (positions < ends[:, None])).any(axis=2)


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets by multiplying their incidence matrices."""
    sides = []
    for sets in (left, right):
        elements = np.concatenate(sets)
        order = np.argsort(elements)
        sides.append(
            (
                len(sets),
                elements[order],
                np.repeat(np.arange(len(sets)), list(map(len, sets)))[order],
            )
        )
    common = np.intersect1d(sides[0][1], sides[1][1])
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(common), SHINGLES_PER_STEP):
        block = common[start : start + SHINGLES_PER_STEP]
        matrices = []
        for num_sets, elements, set_indices in sides:
            span = slice(
                np.searchsorted(elements, block[0]),
                np.searchsorted(elements, block[-1], "right"),
            )
            columns = np.searchsorted(block, elements[span])
            in_block = block[columns] == elements[span]
            matrices.append(np.zeros((num_sets, len(block)), np.float32))
            matrices[-1][set_indices[span][in_block], columns[in_block]] = 1
        overlaps += matrices[0] @ matrices[1].T
    return overlaps


def _verify(candidates: DataFrame, forest: LSHForest, depth: int) -> DataFrame:
    """Verify the pairs whose longest common prefix has exactly this depth and return their link stats."""

    def compare_tiles(cell: pa.Table) -> pa.Table:
        acc = LinkAccumulator(cell)
        paths = (
            cell["paths"].combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
        )
        left, right = (
            np.flatnonzero(cell[side].to_numpy()) for side in ("is_left", "is_right")
        )
        pair_mask = _share_prefix(paths[left], paths[right], depth)
        if depth < DEPTH:
            pair_mask &= ~_share_prefix(paths[left], paths[right], depth + 1)
        if np.array_equal(left, right):
            pair_mask = np.triu(pair_mask, 1)
        if pair_mask.any():
            rows = pair_mask.any(axis=1)
            columns = pair_mask.any(axis=0)
            left, right, pair_mask = (
                left[rows],
                right[columns],
                pair_mask[np.ix_(rows, columns)],
            )
            sets = {
                row: forest.shingles(as_text(cell["text"][row]))
                for row in {*left, *right}
            }
            left_sets = [sets[row] for row in left]
            right_sets = [sets[row] for row in right]
            overlaps = _intersection_sizes(left_sets, right_sets)
            similarity = overlaps / (
                np.add.outer(list(map(len, left_sets)), list(map(len, right_sets)))
                - overlaps
            )
            rows, columns = np.nonzero(pair_mask & (similarity >= forest.threshold))
            acc.add(left[rows], right[columns], similarity[rows, columns])
        return acc.table()

    routed = candidates.select("*", F.inline("groups")).filter(F.col("depth") >= depth)
    routed = routed.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    source = F.col("tile")
    target = F.struct("group", "part")
    sides = [(source <= target).alias("is_left"), (source >= target).alias("is_right")]
    cell = F.struct(
        F.least(source, target).alias("left"), F.greatest(source, target).alias("right")
    ).alias("cell")
    return (
        routed.select(cell, *sides, "node", "copies", "paths", "text")
        .groupBy("cell")
        .applyInArrow(compare_tiles, LINK_STATS_SCHEMA)
    )


def _estimated_recall(link_stats: DataFrame, forest: LSHForest, depth: int) -> float:
    """Estimate recall by weighting each link by its inverse detection probability (Horvitz-Thompson).

    The estimate is conservative: it uses each node's minimum similarity and assumes one extra link at the threshold.
    """
    miss_prob = forest.miss_chance(F.col("weakest"), depth)
    found, missed = link_stats.agg(
        F.count("*"), F.coalesce(F.sum(miss_prob / (1 - miss_prob)), F.lit(0.0))
    ).first()
    miss_prob = forest.miss_chance(forest.threshold, depth)
    return (found + 1) / (found + 1 + missed + miss_prob / (1 - miss_prob))


def _link_documents(
    docs: DataFrame, forest: LSHForest, key: str, text: str, count_links: bool
) -> DataFrame:
    """Link similar documents and assign them to connected components.

    Without ``count_links`` only the components are accurate, but large near-duplicate clusters take linear time.
    """
    texts = docs.select(row_identity(key, text), text).toDF("identity", "text")
    with staging(docs.sparkSession) as stage:
        signatures = stage(_compute_signatures(texts, forest))
        nodes = stage(collapse_exact_duplicates(signatures))
        leaves = stage(_colliding_leaves(nodes, forest.depths()[-1], stage))
        candidates = stage(_candidates(texts, nodes, leaves))
        groups, leader_stats, verified_stats = (
            candidates.select("node", "size", "group"),
            [],
            [],
        )
        if not count_links:
            leader_links = stage(_links_to_leaders(candidates, forest))
            leader_stats = [
                leader_links,
                leader_links.withColumn("node", F.col("root")).dropDuplicates(["node"]),
            ]
            group_id = F.coalesce(F.bitwise_not("root"), "group").alias("group")
            groups = groups.join(leader_links, "node", "left").select(
                "node", "size", group_id
            )
        candidates = stage(
            candidates.drop("size", "group").join(
                _route_nodes(groups, leaves, forest, stage), "node"
            )
        )
        for depth in forest.depths():
            verified_stats.append(stage(_verify(candidates, forest, depth)))
            if (
                _estimated_recall(union_all(verified_stats), forest, depth)
                >= forest.recall
            ):
                break
        return materialize(
            assign_components(
                signatures, nodes, union_all(leader_stats + verified_stats), stage
            )
        )


def jaccard_join(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, ``n_links`` (other rows linked to it) and ``class_id`` (its component's minimum key).

    Texts are compared in full, regardless of length. Null texts and texts without words have no links. The threshold
    is inclusive. Duplicate rows are preserved and linked to each other. Null keys sort last, so ``class_id`` is null
    only if every key in the connected component is null. Empty input produces empty output.
    """
    linked = _link_documents(docs, forest, key, text, count_links=True)
    return linked.select(
        F.col("identity.id").alias(key), "n_links", F.col("leader.id").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row with the minimum key from each ``jaccard_join`` component, preserving all columns."""
    id_col = unique_column_name(docs, "identity")
    row_num_col = unique_column_name(docs, "copy")
    linked = _link_documents(docs, forest, key, text, count_links=False)
    leaders = linked.filter("identity = leader").select(F.col("identity").alias(id_col))
    retained = docs.withColumn(id_col, row_identity(key, text)).join(
        leaders.hint("shuffle_hash"), id_col, "left_semi"
    )
    ranked = retained.withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(id_col).orderBy(key))
    )
    return ranked.filter(F.col(row_num_col) == 1).drop(id_col, row_num_col)
