import zlib
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from funnelmart.llm.sharding import (
    Shard,
    Topology,
    placement,
    shard_manifest,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    count_values,
    make_documents_df,
    uses_python_workers,
)

TOPOLOGY = Topology.uniform(2, 3, 4)
NUM_KEYS = 30_000


def count_key_moves(spark, new_topology: Topology) -> Counter:
    """Count keys per (old shard, new shard) pair after a topology change."""
    shard_cols = (
        placement(col("id"), topology)["shard"] for topology in (TOPOLOGY, new_topology)
    )
    return count_values(
        spark.range(NUM_KEYS).select(*shard_cols).toDF("old", "new"), "old", "new"
    )


def reweight_topology(weights: dict[int, float]) -> Topology:
    return Topology(
        tuple(replace(s, weight=weights.get(s.shard, 1.0)) for s in TOPOLOGY.shards)
    )


def test_adding_shard_moves_proportional_share_of_keys_to_new_shard_only(spark):
    moves = {
        pair: count
        for pair, count in count_key_moves(spark, TOPOLOGY.grown()).items()
        if pair[0] != pair[1]
    }

    assert {new for _, new in moves} == {24}
    assert sum(moves.values()) == pytest.approx(NUM_KEYS / 25, rel=0.1)


def test_key_distribution_is_proportional_to_shard_weights(spark):
    topology = reweight_topology({0: 4.0, 13: 0.0, 23: 0.5})
    keys_per_shard = Counter()
    for (_, new), count in count_key_moves(spark, topology).items():
        keys_per_shard[new] += count

    for shard in topology.shards:
        assert keys_per_shard[shard.shard] == pytest.approx(
            NUM_KEYS * shard.weight / 25.5, rel=0.15
        )


@pytest.mark.parametrize(("other", "subtree"), [(1, range(4)), (5, range(12))])
def test_reweighting_within_subtree_moves_no_keys_outside_it(spark, other, subtree):
    moves = [
        pair
        for pair in count_key_moves(spark, reweight_topology({0: 1.5, other: 0.5}))
        if pair[0] != pair[1]
    ]

    assert moves and all(old in subtree and new in subtree for old, new in moves)


def test_manifest_assigns_contiguous_slots_with_hot_key(spark):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *((doc_id, "text") for doc_id in range(200)),
        *[(7, "text")] * 100,
    ]
    manifest_df = shard_manifest(make_documents_df(spark, documents), TOPOLOGY)

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    assert count_values(manifest_df, "doc_id", "size", "text_crc32") == Counter(
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert count_values(manifest_df, "shard", "slot") == Counter(
        (shard, slot)
        for (shard,), num_rows in count_values(manifest_df, "shard").items()
        for slot in range(num_rows)
    )
    assert not uses_python_workers(manifest_df)


def test_written_shards_match_manifest(spark, tmp_path):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    write_shards(docs_df, TOPOLOGY, str(tmp_path / "shards"))

    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert count_values(stored_df, "document.doc_id", "document.text") == Counter(
        EDGE_CASE_DOCUMENTS
    )
    assert count_values(stored_df, "document.doc_id", "rack", "shard") == count_values(
        shard_manifest(docs_df, TOPOLOGY), "doc_id", "rack", "shard"
    )


def test_empty_input_returns_empty_manifest(spark):
    assert shard_manifest(make_documents_df(spark, []), TOPOLOGY).collect() == []


@pytest.mark.parametrize(
    "shards", [(), (Shard(0, 0, 0, -1.0),), (Shard(0, 0, 0), Shard(1, 1, 0))]
)
def test_rejects_invalid_topology(shards):
    with pytest.raises(ValueError):
        Topology(shards)
