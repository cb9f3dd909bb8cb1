"""Test the generic operators against brute-force results, with rows spread over many partitions."""

import itertools
import random
import statistics
from collections import defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    lit,
    spark_partition_id,
    when,
)

from funnelmart.operators import similarity, spreading
from funnelmart.operators.components import connected_components
from funnelmart.operators.joins import null_safe_join, lookup, salted_join
from funnelmart.operators.running import exact_median, running_totals
from funnelmart.operators.similarity import CommonElementSearch, most_similar
from funnelmart.scratch import Workspace
from tests.support.compare import assert_rows_equal, assert_tables_equal
from tests.support.faults import LARGE_DATA_CONF, configured
from tests.support.rows import make_df


@pytest.fixture(autouse=True)
def spread_out(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 24,000 fact rows, of which a third are duplicates of one row and some have a null key."""
    is_hot_key = col("id") % 3 == 0
    return spark.range(0, 24_000, numPartitions=24).select(
        when(is_hot_key, 0).when(col("id") % 50 > 0, col("id") % 997).alias("key"),
        when(is_hot_key, 0).otherwise(col("id")).alias("value"),
    )


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(0, "hot"), (0, "also hot"), (5, "x"), (None, "y")]
    return make_df(spark, "key bigint, label string", rows)


def get_largest_partition_share(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, labels, how):
    assert_tables_equal(
        salted_join(skewed, labels, ["key"], how), skewed.join(labels, "key", how)
    )


def test_salting_distributes_hot_key_with_duplicate_rows(skewed, labels):
    unique_labels_df = labels.filter("label != 'also hot'")
    assert (
        get_largest_partition_share(skewed.join(unique_labels_df, "key", "left"))
        > 1 / 3
    )
    assert (
        get_largest_partition_share(lookup(skewed, unique_labels_df, ["key"])) < 1 / 4
    )


def test_salted_join_rejects_full_outer_join(skewed, labels):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, labels, ["key"], "full")


def test_null_safe_join_matches_null_with_null_but_not_zero(spark, labels):
    left_df = make_df(spark, "key bigint", [(None,), (7,)])
    assert_rows_equal(
        null_safe_join(left_df, labels, ["key"], "left"), [(None, "y"), (7, None)]
    )


def test_running_totals_continue_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["b", None]), n, rng.randrange(-9, 99))
        for n in range(2000)
    ]
    groups = defaultdict(list)
    for group, n, amount in reversed(rows):
        groups[group].append((n, amount))
    expected = [
        (group, n, amount, running_sum, sum(a for _, a in members))
        for group, members in groups.items()
        for (n, amount), running_sum in zip(
            members, itertools.accumulate(a for _, a in members)
        )
    ]
    amounts_df = make_df(spark, "group string, n int, amount int", rows)
    totals_df = running_totals(
        amounts_df, ["group"], [desc("n")], {"sum": col("amount")}
    )
    assert_rows_equal(totals_df, expected)


def test_exact_median_handles_duplicates_and_even_counts(spark):
    rng = random.Random(2)
    groups = {
        "copies": [1.0] * 500 + [2.0] * 500,
        "odd": [rng.random() for _ in range(1001)],
        None: [rng.uniform(-5, 5) for _ in range(200)],
        "single": [3.5],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    df = make_df(spark, "group string, value double", rows)
    assert_rows_equal(
        exact_median(df, ["group"], "value", "median"),
        [(group, statistics.median(values)) for group, values in groups.items()],
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1300)),
        *((rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(150)),
        *[(3000, 3000), (3001, 3002), (3002, 3001)],
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    assert_rows_equal(
        connected_components(make_df(spark, "one int, other int", edges)),
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )


def nearest_by_brute_force(rows, k):
    sets = defaultdict(set)
    for group, set_id, element in rows:
        sets[group, set_id].add(element)
    for (group, set_id), query_set in sets.items():
        candidates = sorted(
            (
                -len(query_set & other_set) / len(query_set | other_set),
                other_id,
                len(query_set & other_set),
            )
            for (other_group, other_id), other_set in sets.items()
            if other_group == group and other_id != set_id and query_set & other_set
        )
        for rank, (neg_jaccard, other_id, overlap) in enumerate(
            candidates[:k], start=1
        ):
            yield group, set_id, rank, other_id, overlap, -neg_jaccard


@pytest.mark.parametrize("rare_limit", [0, 4, 12, 1000])
def test_most_similar_matches_brute_force_for_any_rare_limit(spark, rare_limit):
    rng = random.Random(rare_limit)
    rows = [
        (group, f"s{n:02}", int(rng.paretovariate(0.6)) % 90)
        for group in ("g1", "g2")
        for n in range(70)
        for _ in range(rng.choice([1, 1, 2, 5, 25]))
    ]
    memberships_df = make_df(spark, "group string, id string, element int", rows)
    result_df = most_similar(memberships_df, ["group"], 3, rare_limit)
    assert_rows_equal(result_df, list(nearest_by_brute_force(rows, 3)))


@pytest.mark.parametrize("family_size", [1, 5], ids=["all_unlike", "clear_neighbours"])
def test_common_element_search_bounds_pair_count_and_tile_size(spark, family_size):
    # 300 sets, each with about 30 of 100 elements, so that every element is common.
    rng, rows = random.Random(1), []
    for n in range(300):
        base_elements = random.Random(n // family_size).sample(range(100), 28)
        rows += [
            ("g", f"s{n:03}", element)
            for element in base_elements + rng.sample(range(100), 2)
        ]
    pair_counts = []
    max_tile_sizes = []
    original_matches = CommonElementSearch.matches

    def spy_matches(self, floors):
        pair_counts.append(
            original_matches(self, floors).select("id", "other_id").distinct().count()
        )
        tile_sizes_df = self.tiles(floors)[1].groupBy("number", "row", "column").count()
        max_tile_sizes.append(tile_sizes_df.agg(F.max("count")).first()[0])
        return original_matches(self, floors)

    memberships_df = make_df(spark, "group string, id string, element int", rows)
    with patch.object(CommonElementSearch, "matches", spy_matches):
        result_df = most_similar(
            memberships_df, ["group"], 3, rare_limit=20, tile_sets=20
        )
    assert_rows_equal(result_df, list(nearest_by_brute_force(rows, 3)))
    assert pair_counts[-1] < 300 * 5 and max(max_tile_sizes) < 40


def test_element_shared_by_all_sets_does_not_cause_cross_join(spark):
    # All pairs of these 60,000 sets would be 3.6 billion rows.
    elements = explode(array(lit(-1), floor(col("id") / 2))).alias("element")
    memberships_df = spark.range(60_000).select(lit("g").alias("group"), "id", elements)
    result_df = most_similar(memberships_df, ["group"], 3).filter("id IN (1, 501)")
    assert_rows_equal(
        result_df.select("id", "rank", "other_id", "shared"),
        [(1, 1, 0, 2), (1, 2, 2, 1), (1, 3, 3, 1)]
        + [(501, 1, 500, 2), (501, 2, 0, 1), (501, 3, 1, 1)],
    )


def test_most_similar_intermediate_tables_are_bounded_by_input_size(spark):
    # 1,200 membership rows produce about 50,000 pairs.
    rng = random.Random(4)
    row_counts = []
    original_written = Workspace.written
    rows = [
        ("g", n, element) for n in range(300) for element in rng.sample(range(25), 4)
    ]

    def spy_written(self, df):
        materialized_df = original_written(self, df)
        row_counts.append(materialized_df.count())
        return materialized_df

    with patch.object(Workspace, "written", spy_written):
        result_df = most_similar(
            make_df(spark, "group string, id int, element int", rows), ["group"], 3
        )
    assert_rows_equal(result_df, list(nearest_by_brute_force(rows, 3)))
    assert max(row_counts) <= len(rows)


@pytest.mark.parametrize("rare_limit", [9, 1000])
def test_most_similar_matches_brute_force_across_blocks(spark, rare_limit):
    rng = random.Random(5)
    rows = [
        (group, f"{'sSé'[n % 3]}{n}", int(rng.paretovariate(0.5)) % 40 or None)
        for group in ("g1", "g2")
        for n in range(80)
        for _ in range(rng.choice([1, 2, 5, 25]))
    ]
    memberships_df = make_df(spark, "group string, id string, element int", rows)
    with patch.object(similarity, "BLOCK_MEMBERS", 100):
        result_df = most_similar(memberships_df, ["group"], 3, rare_limit)
    assert_rows_equal(result_df, list(nearest_by_brute_force(rows, 3)))


def test_reduce_by_key_scales_tasks_with_row_count_and_avoids_skew(skewed):
    with patch.object(spreading, "ROWS_PER_TASK", 500):
        partitioned_df = spreading.reduce_by_key(skewed, ["key"], lambda df: df)
        reduced_df = spreading.reduce_by_key(skewed, ["key"], lambda df: df.distinct())
    assert get_largest_partition_share(partitioned_df) < 1000 / 24_000
    assert_tables_equal(reduced_df, skewed.distinct())
