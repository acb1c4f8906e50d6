"""Sharding by weighted rendezvous hashing over regions, racks and shards (based on CRUSH; Weil et al., SC 2006).

A key is routed down the hierarchy. At each level, every child gets an exponentially distributed score from a hash of
the key and the child's name, with a rate equal to its weight, and the lowest score is selected. Children therefore
receive keys in proportion to their weights. Scores are independent of siblings, so keys only move into or out of a
subtree whose weight has changed.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.numbers import constant_array
from pagetide.llm.columns import uniform_hash
from pagetide.llm.numbering import salt_bucket, number_rows

LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0


@dataclass(frozen=True)
class Topology:
    """The layout of shards across regions and racks. A shard with weight 0 is drained.

    A rack's or region's weight is the sum of its children's, unless ``pinned`` overrides it for the path ``(region,)``
    or ``(region, rack)``. Changes below a pinned node never move keys into or out of its subtree. Adding a shard in a
    new region or a pinned rack moves keys only to that shard.
    """

    shards: Sequence[Shard]
    pinned: Mapping[tuple[str, ...], float] = field(default_factory=dict)

    def __post_init__(self):
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Shard numbers must differ.")
        if any(shard.weight < 0 for shard in self.shards) or not any(
            shard.weight > 0 for shard in self.shards
        ):
            raise ValueError(
                "No shard's weight may be negative, and one must be positive."
            )
        if any(weight <= 0 for weight in self.pinned.values()):
            raise ValueError("Pinned weights must be positive.")

    @classmethod
    def uniform(
        cls, n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
    ) -> "Topology":
        """Create a topology of equally weighted shards, numbered from 0, filling racks and regions in order."""
        racks = [number // shards_per_rack for number in range(n_shards)]
        return cls(
            [
                Shard(n, f"region-{rack // racks_per_region}", f"rack-{rack}")
                for n, rack in enumerate(racks)
            ]
        )

    def levels(self) -> list[dict[tuple, float]]:
        """Return one path-to-weight mapping per level (region, rack, shard), omitting drained nodes."""
        levels = [
            {
                (s.region, s.rack, s.number): s.weight
                for s in self.shards
                if s.weight > 0
            }
        ]
        while len(levels) < len(LEVELS):
            parent_weights = defaultdict(float)
            for path, weight in levels[0].items():
                parent_weights[path[:-1]] += weight
            levels.insert(
                0,
                {
                    path: self.pinned.get(path, weight)
                    for path, weight in parent_weights.items()
                },
            )
        return levels


def locate_shard(key: Column | str, topology: Topology) -> Column:
    """Return a key's (region, rack, shard) struct. Costs one hash per child of each node on the key's path."""

    def score_child(child: Column) -> Column:
        score = -F.log(uniform_hash(key, child["name"])) / child["weight"]
        return F.struct(score.alias("wait"), child["index"].alias("index"))

    parents, index = [()], F.lit(0)
    for level in topology.levels():
        children = {parent: [] for parent in parents}
        for position, (path, weight) in enumerate(level.items()):
            children[path[:-1]].append(
                {"index": position, "name": json.dumps(path), "weight": weight}
            )
        child_lookup = constant_array(
            children.values(), "array<struct<index: int, name: string, weight: double>>"
        )
        parents, index = (
            list(level),
            F.array_min(F.transform(child_lookup[index], score_child))["index"],
        )
    leaves = [dict(zip(LEVELS, path)) for path in parents]
    return constant_array(leaves, "struct<region: string, rack: string, shard: int>")[
        index
    ]


def assign_shards(df: DataFrame, topology: Topology, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive 0-based row number within the shard.

    The shard depends only on the key and the topology, so texts may be null, empty or of any length. Null keys are
    treated like any other key. Rows with duplicate keys are preserved and get adjacent slots in the same shard.
    Empty input produces empty output.
    """
    sharded = df.withColumn("shard", locate_shard(key, topology)["shard"])
    return number_rows(
        sharded, "slot", "shard", salt_bucket(len(topology.shards), key), [key]
    )


def write_shards(
    df: DataFrame, topology: Topology, path: str, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by shard. Each task writes its own part file per shard."""
    assign_shards(df, topology, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
