"""Placing documents in shards by descending a weighted tree of regions, racks and shards.

At each level every child draws ``ln(u) / weight``, with ``u`` a hash of the document's id and the
child's path, and the highest draw wins. This is weighted rendezvous hashing, stacked as in Weil
and others, "CRUSH" (2006). A child wins in proportion to its weight and its draw depends on no
sibling. So a change of weight moves documents only into or out of the subtrees that it touches.

Placement needs neither a shuffle nor a table of documents, and is one built-in expression.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    asc,
    col,
    crc32,
    from_json,
    lit,
    ln,
    monotonically_increasing_id,
    octet_length,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from funnelmart.llm.documents import document_id, text_or_empty
from funnelmart.operators.reuse import with_pushdown_barrier
from funnelmart.operators.running import running_totals
from funnelmart.scratch import temporary_copy

LEVELS = ("region", "rack", "shard")
ID_BYTES = 8


@dataclass(frozen=True, order=True)
class Shard:
    """A leaf of the tree. One of weight 0 is drained: it receives nothing."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


@dataclass(frozen=True)
class Topology:
    """All shards. A rack or region weighs as much as the shards in it."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
            raise ValueError(
                "Weights must be finite and not negative, and one must be positive."
            )
        if len({shard.shard for shard in self.shards}) < len(self.shards):
            raise ValueError("Shard numbers must be unique.")

    @classmethod
    def uniform(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> "Topology":
        """A full tree of equal shards, numbered from 0."""
        per_region = racks_per_region * shards_per_rack
        numbers = range(regions * per_region)
        return cls(
            tuple(Shard(n // per_region, n // shards_per_rack, n) for n in numbers)
        )

    def grown(self, weight: float = 1.0) -> "Topology":
        """The tree with one more shard, which takes documents only into itself.

        For that it opens a region of its own. A shard added to an existing rack also makes that
        rack and its region heavier, and so draws some documents to their other shards.
        """
        path = (
            max(getattr(shard, level) for shard in self.shards) + 1 for level in LEVELS
        )
        return Topology((*self.shards, Shard(*path, weight)))


def placement(key: Column, topology: Topology) -> Column:
    """The struct of ``region``, ``rack`` and ``shard`` for a key. Null is a key like any other."""
    fields = "path: struct<region: int, rack: int, shard: int>, weight: double"
    schema = f"array<struct<{fields}>>"
    for _ in LEVELS[1:]:
        schema = f"array<struct<{fields}, children: {schema}>>"
    in_use = sorted(shard for shard in topology.shards if shard.weight > 0)
    node = _rendezvous_select(
        key, from_json(lit(json.dumps(_build_subtrees(in_use, 0))), schema)
    )
    for _ in LEVELS[1:]:
        node = _rendezvous_select(key, node["children"])
    return node["path"]


def shard_manifest(docs: DataFrame, topology: Topology) -> DataFrame:
    """Each row's ``doc_id``, ``size``, ``text_crc32``, place in the tree and ``slot``.

    The size is the text's UTF-8 bytes, none for null, plus 8 for the id. Slots number a shard's
    rows from 0 by id, null first, and then by checksum. Rows that share an id share a shard and get
    different slots. They are numbered range by range, so no task sees a whole shard.
    """
    entries = docs.select(
        document_id(),
        (octet_length(text_or_empty()).cast("long") + ID_BYTES).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        monotonically_increasing_id().alias("row"),
    )
    placed = with_pushdown_barrier(entries, place=placement(col("doc_id"), topology))
    with temporary_copy(placed.select(*entries.columns, "place.*")) as stored:
        order = [asc("doc_id"), asc("text_crc32"), asc("row")]
        counted = running_totals(stored, ["shard"], order, {"position": lit(1)})
    slot = (col("position") - 1).alias("slot")
    return counted.select("doc_id", "size", "text_crc32", *LEVELS, slot)


def write_shards(docs: DataFrame, topology: Topology, folder: str) -> None:
    """Write Parquet under ``region=/rack=/shard=`` of a new folder, each row as ``document``.

    A shard that is large is split over several tasks and files.
    """
    placed = with_pushdown_barrier(
        docs.select(struct("*").alias("document")),
        place=placement(col("document.doc_id").cast("long"), topology),
    )
    balanced = placed.select("document", "place.*").hint("rebalance", *LEVELS)
    balanced.write.partitionBy(*LEVELS).parquet(folder)


def _build_subtrees(shards: Sequence[Shard], depth: int) -> list[dict]:
    """The nodes of one level above the sorted shards, each with the levels below it."""
    nodes = []
    for _, members in groupby(shards, lambda shard: getattr(shard, LEVELS[depth])):
        leaves = list(members)
        node = {
            "path": {level: getattr(leaves[0], level) for level in LEVELS[: depth + 1]},
            "weight": math.fsum(leaf.weight for leaf in leaves),
        }
        if depth + 1 < len(LEVELS):
            node["children"] = _build_subtrees(leaves, depth + 1)
        nodes.append(node)
    return nodes


def _rendezvous_select(key: Column, children: Column) -> Column:
    def drawn(child: Column) -> Column:
        bits = shiftrightunsigned(xxhash64(child["path"], key), 12)
        draw = ln((bits.cast("double") + 0.5) / 2.0**52) / child["weight"]
        return struct(draw.alias("draw"), child.alias("node"))

    return array_max(transform(children, drawn))["node"]
