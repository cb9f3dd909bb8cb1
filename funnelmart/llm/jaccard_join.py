"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each set generates signatures (see ``shingles``), and prefix filtering drops the ``spare`` most
   frequent ones, which is where boilerplate appears. Sets that still share a signature are
   assigned to the same *cell*, a candidate block identified by its minimum set id. Every similar
   pair shares a cell, and most sets are in no cell.
3. Each cell is self-joined using a count-vector R-tree (see ``rtree``), and the candidate pairs are
   verified. A cell too large for one task is split into tiles, which are joined pairwise.

Shingles are compared as 64-bit hashes. Candidates are never capped, sampled or dropped.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from funnelmart.llm.arrays import rebatch_by_bytes
from funnelmart.llm.documents import (
    BROADCAST_BYTES,
    document_key,
    join_by_key,
    text_or_empty,
    drop_by_key,
)
from funnelmart.llm.rtree import similar_sets
from funnelmart.llm.shingles import Similarity
from funnelmart.operators.components import connected_components
from funnelmart.operators.joins import null_safe_join, lookup
from funnelmart.operators.sieve import build_bloom_filter, probe_bloom_filter
from funnelmart.scratch import Workspace, workspace, written

TILE_SHINGLES = 1_000_000
# Each set counts as at least this many shingles, which bounds the number of sets per tile.
_MIN_WEIGHT = 250
_BATCH_BYTES = 4 * 1024 * 1024
_SIGNATURE_LISTS_TYPE = pa.list_(
    pa.struct({"spare": pa.int32(), "signatures": pa.list_(pa.int64())})
)
_PROFILE_SCHEMA = (
    "key struct<doc_id: long, text_hash: long>, n_shingles long, digest binary,"
    " lists array<struct<spare: int, signatures: array<long>>>"
)


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``group_size`` and ``kept`` per row.

    A group is a connected component of similar pairs, identified by its minimum id. Exactly one row
    per group is kept: the one with the minimum id, with nulls last. A null or wordless text forms a
    singleton group. All other duplicate rows share a group.
    """
    groups = _compute_groups(docs, similarity, tile_shingles)
    return groups.select(
        "key.doc_id", "n_shingles", "component_id", "group_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` keeps, preserving all columns."""
    duplicates = _compute_groups(docs, similarity, tile_shingles).filter(
        col("group_size") > 1
    )
    representatives = join_by_key(
        docs, duplicates.filter("kept").select("key"), "left_semi"
    )
    deduplicated = representatives.groupBy("key").agg(first("row").alias("row"))
    return drop_by_key(docs, duplicates).union(deduplicated.select("row.*"))


def similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's set membership.

    A pair is the ``left_id`` and ``right_id`` of two representatives. Membership maps each row's
    ``doc_id`` to its ``representative_id``, the minimum id with the same non-empty set. The number
    of pairs is quadratic in group size; :func:`near_duplicate_groups` avoids generating them all.
    """
    with workspace(docs.sparkSession, "jaccard") as scratch:
        join = _Join.prepared(docs, similarity, tile_shingles, scratch)
        representatives = join.members.groupBy("set").agg(
            F.min("key.doc_id").alias("representative_id")
        )
        oversized = join.places.filter("weight > tile").withColumn(
            "is_stray", lit(True)
        )
        tile_tasks = _tile_pairs(oversized.withColumn("label", col("set")))
        tasks = join.whole_cells().unionByName(tile_tasks)
        edges = join.links(tasks, every_link=True).distinct()
        for side in ("left", "right"):
            edges = null_safe_join(
                edges, representatives.toDF(side, f"{side}_id"), [side]
            )
        sorted_ids = array_sort(array("left_id", "right_id"))
        pairs = edges.select(
            sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id")
        )
        membership = _join_lookup(join.members, representatives, "set").select(
            "key.doc_id", "representative_id"
        )
        return written(pairs, "similar-pairs"), written(membership, "membership")


@dataclass(frozen=True)
class _Join:
    """Intermediate tables for the similarity join.

    ``members`` maps rows to sets, ``places`` maps sets to cells, and ``texts`` maps sets to text.
    """

    similarity: Similarity
    members: DataFrame
    places: DataFrame
    texts: DataFrame

    @classmethod
    def prepared(
        cls,
        docs: DataFrame,
        similarity: Similarity,
        tile_shingles: int,
        scratch: Workspace,
    ) -> "_Join":
        docs = docs.select("doc_id", text_or_empty().alias("text"))
        profiles = scratch.written(_build_profiles(docs, similarity))
        duplicate_sets = (
            profiles.filter(col("n_shingles") > 0)
            .groupBy("digest")
            .agg(F.min("node").alias("set"), count("*").alias("copies"))
            .filter(col("copies") > 1)
        )
        members = scratch.written(
            _join_lookup(
                profiles.drop("lists"), scratch.written(duplicate_sets), "digest"
            ).select("key", "node", "n_shingles", coalesce("set", "node").alias("set"))
        )
        duplicate_nodes = members.filter(col("node") != col("set")).select("node")
        assignments = _assign_cells(
            _join_lookup(profiles, duplicate_nodes, "node", "left_anti"), scratch
        )
        enriched = scratch.written(
            assignments.join(members.filter("node = set"), "set")
        )
        weight = F.sum(greatest("n_shingles", lit(_MIN_WEIGHT))).alias("weight")
        assignments = scratch.written(
            null_safe_join(
                enriched, enriched.groupBy("cell").agg(weight), ["cell"]
            ).select(
                "cell",
                "set",
                "key",
                "n_shingles",
                "weight",
                lit(tile_shingles).alias("tile"),
            )
        )
        texts = (
            join_by_key(
                docs,
                scratch.written(assignments.select("key", "set").distinct()),
                "inner",
            )
            .groupBy("set")
            .agg(first("row.text").cast("binary").alias("text"))
        )
        return cls(similarity, members, assignments.drop("key"), scratch.written(texts))

    def whole_cells(self) -> DataFrame:
        """Build one task for each cell that fits in a single tile."""
        small_cells = self.places.filter("weight <= tile")
        return _build_tasks(small_cells.withColumn("label", col("set")), lit(0), lit(0))

    def links(self, tasks: DataFrame, every_link: bool = False) -> DataFrame:
        """Return edges between similar sets in each task.

        Unless ``every_link`` is set, return only enough edges to preserve connectivity.
        """
        similarity = self.similarity

        def find_edges(task: pa.Table) -> pa.Table:
            shingle_sets = [
                similarity.shingles(text) for text in task["text"].to_pylist()
            ]
            labels = None if every_link else task["label"].to_numpy()
            pairs = np.array(
                list(similar_sets(shingle_sets, similarity.threshold, labels)), np.int64
            )
            edges = task["set"].to_numpy()[pairs.reshape(-1, 2)]
            return pa.table({"left": edges.min(axis=1), "right": edges.max(axis=1)})

        grouped = tasks.join(self.texts, "set").groupBy("cell", "low", "high")
        return grouped.applyInArrow(find_edges, "left long, right long")

    def components(self, scratch: Workspace) -> DataFrame:
        """Map each connected ``node`` to its ``component``, omitting each component's minimum node.

        An oversized cell is mostly one group of near-duplicates. Its tiles are first self-joined
        under two different hash partitionings, which connects most sets at linear cost. Only sets
        outside the cell's largest component then need to be compared with every tile.
        """
        oversized = self.places.filter("weight > tile")
        if oversized.isEmpty():
            return connected_components(self.links(self.whole_cells()))

        replicated = oversized.withColumns(
            {"label": col("set"), "cut": explode(lit([0, 1]))}
        )
        tile_id = pmod(xxhash64("set", "cut"), ceil(col("weight") / col("tile")))
        tasks = self.whole_cells().unionByName(
            _build_tasks(replicated, col("cut"), tile_id)
        )
        initial_components = connected_components(self.links(tasks))

        labelled = scratch.written(
            oversized.join(
                initial_components.toDF("set", "label"), "set", "left"
            ).withColumn("label", coalesce("label", "set"))
        )
        sizes = labelled.groupBy("cell", "label").count()
        largest_components = sizes.groupBy("cell").agg(
            F.max(struct("count", "label"))["label"].alias("bulk")
        )
        flagged = _join_lookup(labelled, largest_components, "cell").withColumn(
            "is_stray", expr("label != bulk")
        )
        return connected_components(
            initial_components.union(self.links(_tile_pairs(scratch.written(flagged))))
        )


def _compute_groups(
    docs: DataFrame, similarity: Similarity, tile_shingles: int
) -> DataFrame:
    with workspace(docs.sparkSession, "jaccard") as scratch:
        join = _Join.prepared(docs, similarity, tile_shingles, scratch)
        components = join.components(scratch).toDF("set", "group")
        rank = struct(col("key.doc_id").isNull().alias("no_id"), "key", "node")
        members = _join_lookup(join.members, components, "set").select(
            "key",
            "n_shingles",
            coalesce("group", "set").alias("group"),
            rank.alias("rank"),
        )
        groups = members.groupBy("group").agg(
            F.min("rank").alias("winner"), count("*").alias("group_size")
        )
        min_rank = coalesce("winner", "rank")
        return written(
            _join_lookup(
                members, scratch.written(groups.filter("group_size > 1")), "group"
            ).select(
                "key",
                "n_shingles",
                min_rank["key"]["doc_id"].alias("component_id"),
                coalesce("group_size", lit(1)).alias("group_size"),
                (col("rank") == min_rank).alias("kept"),
            ),
            "near-duplicates",
        )


def _join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    return lookup(df, lookup_df, [join_key], how, BROADCAST_BYTES)


def _build_profiles(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each row a ``node`` id and compute its shingle set's size, digest and signatures."""

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            shingle_sets = [
                similarity.shingles(text) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
                    "lists": pa.array(
                        map(similarity.signatures, shingle_sets), _SIGNATURE_LISTS_TYPE
                    ),
                }
            )

    texts = docs.select(document_key().alias("key"), col("text").cast("binary"))
    return texts.mapInArrow(profile_batches, _PROFILE_SCHEMA).withColumn(
        "node", monotonically_increasing_id()
    )


def _assign_cells(profiles: DataFrame, scratch: Workspace) -> DataFrame:
    """Assign sets to cells using prefix filtering, returning one row per ``set`` and ``cell``.

    The rarest signature shared by two similar sets has at least ``spare`` more frequent signatures
    in both lists, so both sets retain it.
    """
    signatures = profiles.select(
        "node", posexplode("lists").alias("number", "list")
    ).select(
        "node", "number", "list.spare", explode("list.signatures").alias("signature")
    )
    shared = scratch.written(
        signatures.groupBy("signature").count().filter(col("count") > 1)
    )
    probed = probe_bloom_filter(
        signatures, col("signature"), build_bloom_filter(shared, col("signature"))
    )
    rarest_first = sort_array(collect_list(struct("count", "signature")))
    signature_lists = (
        probed.filter("passes")
        .join(shared, "signature")
        .groupBy("node", "number", "spare")
        .agg(rarest_first["signature"].alias("signatures"))
        .filter(size("signatures") > col("spare"))
    )
    prefix = F.slice("signatures", 1, size("signatures") - col("spare"))
    prefix_signatures = scratch.written(
        signature_lists.select("node", explode(prefix).alias("signature"))
    )
    cells = prefix_signatures.groupBy("signature").agg(
        F.min("node").alias("cell"), count("*").alias("sets")
    )
    joined = null_safe_join(
        prefix_signatures, cells.filter(col("sets") > 1), ["signature"]
    )
    assignments = joined.select("cell", col("node").alias("set")).distinct()
    return _merge_cells(scratch.written(assignments))


def _merge_cells(assignments: DataFrame) -> DataFrame:
    """Merge each cell into the lowest-numbered cell that contains its minimum set id.

    Near-duplicates would otherwise produce many cells with almost the same members.
    """
    merge_targets = assignments.groupBy("set").agg(F.min("cell")).toDF("cell", "home")
    return (
        null_safe_join(assignments, merge_targets, ["cell"])
        .select(col("home").alias("cell"), "set")
        .distinct()
    )


def _build_tasks(assignments: DataFrame, low: Column, high: Column) -> DataFrame:
    return assignments.select(
        "cell",
        low.cast("long").alias("low"),
        high.cast("long").alias("high"),
        "set",
        "label",
    )


def _tile_pairs(assignments: DataFrame) -> DataFrame:
    """Build tasks that compare each outlier set (``is_stray``) with every other set in its cell.

    Outliers are hashed into a cell's first tiles. Two tiles are paired if either holds outliers.
    """
    tile_fraction = greatest("n_shingles", lit(_MIN_WEIGHT)) / col("tile")
    tile_counts = assignments.groupBy("cell").agg(
        ceil(F.sum(when(col("is_stray"), tile_fraction).otherwise(0))).alias(
            "stray_tiles"
        ),
        ceil(F.sum(when(col("is_stray"), 0).otherwise(tile_fraction))).alias(
            "bulk_tiles"
        ),
    )
    outlier_tiles = col("stray_tiles")
    bulk_tiles = col("bulk_tiles")
    set_hash = xxhash64("set")
    tile_id = when(col("is_stray"), pmod(set_hash, outlier_tiles)).otherwise(
        outlier_tiles + pmod(set_hash, bulk_tiles)
    )
    num_paired_tiles = when(col("is_stray"), outlier_tiles + bulk_tiles).otherwise(
        outlier_tiles
    )
    paired = _join_lookup(
        assignments, tile_counts.filter(outlier_tiles > 0), "cell", "inner"
    ).withColumn("other", explode(sequence(lit(0), num_paired_tiles - 1)))
    return _build_tasks(paired, least(tile_id, "other"), greatest(tile_id, "other"))
