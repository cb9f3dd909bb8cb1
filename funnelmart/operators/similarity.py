"""Exact nearest-neighbour search over sets by Jaccard similarity, without comparing all pairs.

A self-join on an element is quadratic in that element's frequency, so one element that appears in
nearly every set would amount to a cross join. Elements are therefore split by frequency:

* A *rare* element appears in a bounded number of sets, so joining on it is linear in the input.
  The pairs still far outnumber the input rows, so they are never shuffled or stored. Whole sets
  are sent to tiles of bounded size, which count overlaps and keep only the top k pairs per set.
* A *common* element is joined only where it can still change the result. A few seed candidates give
  each set a threshold (``floor``): a lower bound on the similarity of its k-th neighbour. Prefix
  filtering then probes only the set's rarest common elements, as many as the threshold requires.
  Among sets with identical common elements, only the smallest few are candidates, because they
  outrank the others for any query set. Positional and fixed-size bitmap filters bound each match
  inside the join, so pairs below the threshold are never emitted. The join is partitioned into
  tiles so that no task receives all the sets of one element.

The remaining pairs are verified exactly, so pruning affects the cost but never the result. If all
sets are equally dissimilar, most of them must still be compared within the tiles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    bit_count,
    bit_or,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from funnelmart.operators.joins import null_safe_join
from funnelmart.operators.peers import with_group_totals
from funnelmart.operators.ranking import top_k
from funnelmart.operators.running import running_totals
from funnelmart.operators.set_tiles import top_k_in_tile
from funnelmart.operators.spreading import reduce_by_key, estimate_num_partitions
from funnelmart.operators.unions import union_all
from funnelmart.scratch import Workspace, workspace, written

MAX_RARE_FREQUENCY = 8192
SETS_PER_TILE = 2048
BLOCK_MEMBERS = 1_000_000

_BITMAP_COLUMNS = [f"bitmap_{word}" for word in range(8)]
_OTHER_SIDE_ALIASES = {
    name: f"other_{name}" for name in ("id", "size", "common", "rest", *_BITMAP_COLUMNS)
}


def most_similar(
    memberships: DataFrame,
    by: Sequence[str],
    k: int,
    rare_limit: int = MAX_RARE_FREQUENCY,
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Return each set's ``k`` nearest neighbours among the overlapping sets in its group.

    ``memberships`` has the ``by`` columns, ``id`` and ``element``, and may contain duplicates. The
    result has ``by``, ``id``, ``rank``, ``other_id``, ``shared`` and ``similarity``; ties go to the
    lowest id. An element is rare if it appears in at most ``rare_limit`` sets. Each set must fit in
    a single task.
    """
    with workspace(memberships.sparkSession, "similarity") as scratch:
        frequency = count("*").alias("holders")
        members = with_group_totals(memberships.distinct(), [*by, "element"], frequency)
        members = scratch.written(members)
        sets = scratch.written(members.groupBy(*by, "id").agg(count("*").alias("size")))
        pairs = scratch.written(
            _find_rare_element_pairs(members, sets, by, k, rare_limit)
        )
        common_members = members.filter(col("holders") > rare_limit)
        if not common_members.isEmpty():
            search = CommonElementSearch(
                common_members, sets, by, k, tile_sets, scratch
            )
            pairs = search.contenders(pairs)
        top_pairs = _top_k_pairs(_join_set_metadata(pairs, sets, by), by, k)
        columns = (*by, "id", "rank", "other_id", "shared", "similarity")
        return written(top_pairs.select(*columns), "similar")


class CommonElementSearch:
    """Finds the candidate pairs for each set's top ``k``, taking common elements into account.

    Each group's common elements are numbered by ascending frequency. ``words`` stores each set's
    common elements as a bitset, which is XOR-folded into a fixed-size bitmap. The Hamming distance
    between two bitmaps is a lower bound on the size of the sets' symmetric difference (Sandes et
    al., "Bitmap Filter", 2020).
    """

    def __init__(
        self,
        common_members: DataFrame,
        sets: DataFrame,
        by: Sequence[str],
        k: int,
        tile_sets: int,
        scratch: Workspace,
    ):
        self.by = by
        self.k = k
        self.tile_sets = tile_sets
        self.store = scratch.written
        self.own = ["id", *by]
        self.pair = [*by, "id", "other_id"]
        elements = common_members.select(*by, "element", "holders").distinct()
        rarest_first = [asc("holders"), asc("element")]
        element_ranks = running_totals(
            elements, by, rarest_first, {"number": lit(1)}, self.store
        )
        ranked_members = null_safe_join(
            common_members.drop("holders"), element_ranks, ["element", *by]
        )
        rarest_last = [desc("number")]
        suffix_lengths = running_totals(
            ranked_members, self.own, rarest_last, {"rest": lit(1)}, self.store
        )
        # ``rest`` is the suffix length: the set's number of common elements from this one onwards.
        self.members = self.store(
            suffix_lengths.select(*self.own, "number", "holders", "rest")
        )
        self.words = self.store(
            self.members.groupBy(*self.own, shiftright("number", 6).alias("word")).agg(
                bit_or(expr("shiftleft(1L, int(number % 64))")).alias("bits")
            )
        )
        self.sets = self.store(
            null_safe_join(sets, self._outlines(), self.own, "left").fillna(0)
        )

    def contenders(self, rare_pairs: DataFrame) -> DataFrame:
        """Return the top-k candidate pairs, with ``shared`` counting rare and common elements.

        A pair missing from ``rare_pairs`` may be undercounted, but k others outrank it anyway.
        The first pass only tightens the thresholds, by verifying the matches with the highest bounds.
        """
        enriched_pairs = _join_set_metadata(rare_pairs, self.sets, self.by)
        bounded_pairs = enriched_pairs.withColumn(
            "bound", _jaccard(col("shared") + _common_overlap_upper_bound())
        )
        seed_pairs = self._counted(
            self._most_promising(bounded_pairs), self._neighbours_by_hash()
        )
        first_pass_pairs = self._most_promising(self.matches(self._floors(seed_pairs)))
        thresholds = self._floors(seed_pairs, self._counted(first_pass_pairs))
        viable_pairs = null_safe_join(
            bounded_pairs, thresholds, self.own, "left"
        ).filter(_meets_threshold(col("bound")))
        return self._counted(viable_pairs, self.matches(thresholds))

    def matches(self, thresholds: DataFrame) -> DataFrame:
        """Return pairs whose ``bound`` on common elements alone meets the query set's threshold."""
        query_df, candidate_df = self.tiles(thresholds)
        # Positional filter: two sets have no overlap before their rarest shared element.
        upper_bound = _jaccard(
            least(_common_overlap_upper_bound(), "rest", "other_rest")
        )
        return (
            query_df.join(candidate_df, [*self.by, "number", "row", "column"])
            .filter((col("id") != col("other_id")) & _meets_threshold(upper_bound))
            .select(
                *self.pair,
                lit(0).alias("shared"),
                _jaccard(_common_overlap_upper_bound()).alias("bound"),
            )
        )

    def tiles(self, thresholds: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the join's query and candidate sides, tiled per element by ``row`` and ``column``."""
        query_df = null_safe_join(
            self.members,
            null_safe_join(self.sets, thresholds, self.own, "left"),
            self.own,
        )
        query_df = query_df.filter(_meets_threshold(col("rest") / col("size")))
        # Keep k + 1, because one of the smallest sets may be the query set itself.
        size_order = [asc("size"), asc("id")]
        fingerprint_keys = [*self.by, "fingerprint"]
        smallest_sets = top_k(
            self.sets, fingerprint_keys, size_order, self.k + 1, "nth", ties=False
        )
        candidate_df = null_safe_join(
            self.members, smallest_sets.drop("fingerprint", "nth"), self.own
        )

        grid_size = ceil(col("holders") / self.tile_sets)
        num_partitions = int(
            thresholds.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )

        def assign_tiles(
            df: DataFrame, hashed_axis: str, replicated_axis: str
        ) -> DataFrame:
            tiled_df = df.withColumns(
                {
                    hashed_axis: pmod(xxhash64("id"), grid_size),
                    replicated_axis: explode(sequence(lit(0), grid_size - 1)),
                }
            )
            # Tiles are small but compute-heavy. An explicit partition count prevents AQE coalescing.
            return tiled_df.drop("holders").repartition(
                num_partitions, *self.by, "number", "row", "column"
            )

        tiled_candidates = assign_tiles(
            candidate_df, "column", "row"
        ).withColumnsRenamed(_OTHER_SIDE_ALIASES)
        return assign_tiles(query_df, "row", "column"), tiled_candidates

    def _outlines(self) -> DataFrame:
        """Compute the count, bitmap and 128-bit fingerprint of each set's common elements."""
        fingerprint_parts = (
            bit_xor(xxhash64(lit(seed), "word", "bits")) for seed in (1, 2)
        )
        bitmap_words = (
            bit_xor(
                when(col("word") % len(_BITMAP_COLUMNS) == word, col("bits"))
            ).alias(name)
            for word, name in enumerate(_BITMAP_COLUMNS)
        )
        return self.words.groupBy(*self.own).agg(
            F.sum(bit_count("bits")).alias("common"),
            struct(*fingerprint_parts).alias("fingerprint"),
            *bitmap_words,
        )

    def _neighbours_by_hash(self) -> DataFrame:
        """Pair each set with its neighbours in MinHash order, which clusters similar sets."""
        minhash = struct(*(F.min(xxhash64(lit(seed), "number")) for seed in range(4)))
        signatures = self.members.groupBy(*self.own).agg(minhash.alias("minima"))
        repartitioned_df = signatures.repartitionByRange(*self.by, "minima", "id")
        window = Window.partitionBy(*self.by, "range").orderBy("minima", "id")
        neighbour_ids = collect_list("id").over(window.rowsBetween(-self.k, self.k))
        return (
            self.store(repartitioned_df.withColumn("range", spark_partition_id()))
            .withColumn("around", neighbour_ids)
            .select(
                *self.own, explode("around").alias("other_id"), lit(0).alias("shared")
            )
            .filter(col("id") != col("other_id"))
        )

    def _most_promising(self, bounded_pairs: DataFrame) -> DataFrame:
        """Keep each set's pairs with the highest bounds, dropping the rest before the shuffle."""
        window = Window.partitionBy(*self.own).orderBy(desc("bound"), "other_id")
        return bounded_pairs.withColumn("nth", dense_rank().over(window)).filter(
            f"nth <= {2 * self.k}"
        )

    def _counted(self, *pair_dfs: DataFrame) -> DataFrame:
        """Deduplicate pairs and add their common-element overlap to the rare count in ``shared``."""
        pairs = self.store(self._once(pair_dfs))
        other_words = self.words.withColumnsRenamed(
            {"id": "other_id", "bits": "other_bits"}
        )
        overlap = bit_count(col("bits").bitwiseAND(col("other_bits"))).alias("shared")
        joined_words = pairs.join(self.words, self.own).join(
            other_words, ["other_id", "word", *self.by]
        )
        partial_counts = pairs.unionByName(joined_words.select(*self.pair, overlap))
        return self.store(
            partial_counts.groupBy(*self.pair).agg(F.sum("shared").alias("shared"))
        )

    def _floors(self, *verified_dfs: DataFrame) -> DataFrame:
        top_pairs = _top_k_pairs(
            _join_set_metadata(self._once(verified_dfs), self.sets, self.by),
            self.by,
            self.k,
        )
        kth_pairs = top_pairs.filter(col("rank") == self.k)
        return self.store(kth_pairs.select(*self.own, col("similarity").alias("floor")))

    def _once(self, pair_dfs: Sequence[DataFrame]) -> DataFrame:
        all_pairs = union_all(df.select(*self.pair, "shared") for df in pair_dfs)
        return all_pairs.groupBy(*self.pair).agg(F.max("shared").alias("shared"))


def _find_rare_element_pairs(
    members: DataFrame, sets: DataFrame, by: Sequence[str], k: int, rare_limit: int
) -> DataFrame:
    """Return each set's top pairs among those sharing rare elements, with their rare overlap count.

    Each group's sets are hashed into blocks of about ``BLOCK_MEMBERS`` members. Each pair of blocks
    is compared in a tile, which returns at most ``k`` pairs per set.
    """
    is_rare = col("holders") <= rare_limit
    list_aggs = [
        # Wrap elements in a struct so that collect_list keeps nulls.
        collect_list(when(condition, struct("element")))["element"].alias(name)
        for name, condition in (("rare", is_rare), ("common", ~is_rare))
    ]
    element_lists = reduce_by_key(
        members, ["id", *by], lambda df: df.groupBy(*by, "id").agg(*list_aggs)
    )
    total_size = F.sum("size")
    group_sizes = sets.groupBy(*by).agg(
        total_size.alias("size"), ceil(total_size / BLOCK_MEMBERS).alias("blocks")
    )
    tile_coords = (
        struct(col(row).alias("row"), col(column).alias("column"))
        for row, column in (("block", "partner"), ("partner", "block"))
    )
    tiled_df = (
        null_safe_join(element_lists.filter(size("rare") > 0), group_sizes, by)
        .withColumn("block", pmod(xxhash64("id"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .select(
            *element_lists.columns, "block", inline(array_distinct(array(*tile_coords)))
        )
    )
    tile_keys = [*by, "row", "column"]
    output_template = sets.select(
        *by, "id", col("id").alias("other_id"), col("size").alias("shared")
    )
    num_shuffled_members = (
        group_sizes.agg(F.sum(col("size") * (2 * col("blocks") - 1))).first()[0] or 0
    )
    return (
        tiled_df.repartition(
            estimate_num_partitions(sets.sparkSession, num_shuffled_members), *tile_keys
        )
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: top_k_in_tile(tile, by, k), output_template.schema.toNullable()
        )
    )


def _join_set_metadata(
    pairs: DataFrame, sets: DataFrame, by: Sequence[str]
) -> DataFrame:
    metadata = sets.drop("fingerprint")
    other_metadata = metadata.withColumnsRenamed(_OTHER_SIDE_ALIASES)
    return null_safe_join(
        null_safe_join(pairs, metadata, ["id", *by]), other_metadata, ["other_id", *by]
    )


def _common_overlap_upper_bound() -> Column:
    """Return an upper bound on two sets' common-element overlap, from their counts and bitmaps."""
    xor_words = (
        col(name).bitwiseXOR(col(_OTHER_SIDE_ALIASES[name])) for name in _BITMAP_COLUMNS
    )
    hamming_distance = sum(map(bit_count, xor_words))
    twice_max_overlap = col("common") + col("other_common") - hamming_distance
    return least(shiftright(twice_max_overlap, 1), "common", "other_common")


def _meets_threshold(similarity: Column) -> Column:
    return similarity >= coalesce("floor", lit(0.0))


def _jaccard(overlap: Column) -> Column:
    return overlap / (col("size") + col("other_size") - overlap)


def _top_k_pairs(pairs: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    scored_pairs = pairs.withColumn("similarity", _jaccard(col("shared")))
    order_by = [desc("similarity"), asc("other_id")]
    return top_k(scored_pairs, [*by, "id"], order_by, k, "rank", ties=False)
