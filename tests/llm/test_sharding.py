import zlib
from collections import Counter
from dataclasses import replace

import pytest

from pagetide.llm.queries import document_shards
from pagetide.llm.sharding import (
    Shard,
    Topology,
    assign_shards,
    locate_shard,
    write_shards,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_input_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import bag, get_executed_plan, make_df

NUM_KEYS = 20_000
EIGHT_SHARD_TOPOLOGY = Topology.uniform(8)


def count_shard_moves(spark, before: Topology, after: Topology) -> Counter:
    """Count keys per (source shard, target shard) pair, including keys that do not move."""
    return bag(
        spark.range(NUM_KEYS).select(
            locate_shard("id", before)["shard"], locate_shard("id", after)["shard"]
        )
    )


def assert_contiguous_slots(rows) -> None:
    for shard, size in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(size)
        )


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = [1, 2, 0, 4, 1, 1, 3, 4]
    topology = Topology(
        [
            replace(shard, weight=weight)
            for shard, weight in zip(EIGHT_SHARD_TOPOLOGY.shards, weights)
        ]
    )
    counts = count_shard_moves(spark, topology, topology)
    assert [counts[n, n] / NUM_KEYS for n in range(8)] == pytest.approx(
        [weight / 16 for weight in weights], abs=0.01
    )
    assert counts[2, 2] == 0


def test_adding_shard_in_new_region_moves_only_its_share_of_keys(spark):
    moves = {
        pair: count
        for pair, count in count_shard_moves(
            spark, EIGHT_SHARD_TOPOLOGY, Topology.uniform(9)
        ).items()
        if pair[0] != pair[1]
    }
    assert set(moves) == {(source, 8) for source in range(8)}
    assert sum(moves.values()) / NUM_KEYS == pytest.approx(1 / 9, abs=0.01)


def test_keys_move_only_into_subtrees_that_gained_weight(spark):
    reweighted_topology = Topology(
        [
            replace(EIGHT_SHARD_TOPOLOGY.shards[0], weight=3),
            *EIGHT_SHARD_TOPOLOGY.shards[1:],
        ]
    )
    for source, target in count_shard_moves(
        spark, EIGHT_SHARD_TOPOLOGY, reweighted_topology
    ):
        into_region = source >= 4 > target
        into_rack = source in (2, 3) and target < 2
        assert (
            source == target or into_region or into_rack or (source, target) == (1, 0)
        )


def test_rebalancing_stays_within_pinned_rack(spark):
    expanded_topology = Topology(
        [*EIGHT_SHARD_TOPOLOGY.shards, Shard(8, "region-0", "rack-1")],
        pinned={("region-0", "rack-1"): 2},
    )
    assert {
        pair
        for pair in count_shard_moves(spark, EIGHT_SHARD_TOPOLOGY, expanded_topology)
        if pair[0] != pair[1]
    } == {(2, 8), (3, 8)}


@pytest.mark.parametrize(
    "shards", [[], [Shard(0, "a", "b", 0)], [Shard(0, "a", "b"), Shard(0, "a", "c")]]
)
def test_invalid_topology_raises(shards):
    with pytest.raises(ValueError):
        Topology(shards)


def test_assigns_slots_to_all_edge_case_rows(spark):
    rows = [
        (None, "no key"),
        (None, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, "long " * 200_000),
    ]
    assigned_rows = assign_shards(
        with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)),
        EIGHT_SHARD_TOPOLOGY,
    ).collect()
    assert bag((row.doc_id, row.text) for row in assigned_rows) == bag(rows)
    assert len({(row.doc_id, row.shard) for row in assigned_rows}) == 4
    assert_contiguous_slots(assigned_rows)
    assert_input_columns_preserved(assigned_rows[0], "shard", "slot")
    assert assign_shards(documents(spark, []), EIGHT_SHARD_TOPOLOGY).collect() == []


def test_slot_assignment_ignores_input_partitioning_and_shuffles_by_cell(spark):
    keys_df = spark.range(2000).toDF("doc_id")
    assigned_df = assign_shards(keys_df, Topology.uniform(1))
    assert bag(assigned_df) == bag(
        assign_shards(keys_df.repartition(5), Topology.uniform(1))
    )
    assert "hashpartitioning(cell" in get_executed_plan(assigned_df)


def test_written_shards_contain_all_documents(spark, tmp_path):
    docs_df = documents(spark, [f"text {i}" for i in range(100)])
    write_shards(docs_df, EIGHT_SHARD_TOPOLOGY, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 8
    assert bag(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text")
    ) == bag(docs_df)


def test_document_shards_returns_metadata_for_every_document(spark, corpus_dir):
    texts = dict(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = document_shards(spark, corpus_dir).collect()
    digests = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    ]
    assert bag(row[:4] for row in rows) == bag(digests)
    assert {row.shard for row in rows} == set(range(8))
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    assert_contiguous_slots(rows)
