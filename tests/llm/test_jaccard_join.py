import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelmart.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from funnelmart.llm.rtree import CountVectorTree, similar_sets
from funnelmart.llm.shingles import Similarity
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    count_values,
    replace_words,
    make_documents_df,
    generate_text,
)

STRICT_SIMILARITY = Similarity(3, Fraction(9, 10))
WORDS = generate_text(7, 400).split()
# Near-duplicates of varying similarity, a transitive chain with dissimilar endpoints, a pair exactly
# at the threshold, short texts, and unrelated texts with shared boilerplate.
TEXTS = [
    *(replace_words(generate_text(1, 120), seed % 5, seed) for seed in range(60)),
    *(" ".join(WORDS[start : start + 100]) for start in range(0, 120, 4)),
    *(" ".join(WORDS[300:stop]) for stop in (311, 312)),
    *("One", "one\n", "one two", "ONE\ttwo", "one two", "É", "é"),
    *(f"{generate_text(2, 30)} {generate_text(seed, 40)}" for seed in range(100, 130)),
]


def shingle_set(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + size]) for start in starts)


def find_similar_pairs(texts, similarity: Similarity) -> list[tuple[int, int]]:
    sets = [shingle_set(text, similarity.words) for text in texts]
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a
        and (num_shared := len(a & b))
        >= similarity.threshold * (len(a) + len(b) - num_shared)
    ]


def components(num_nodes: int, edges) -> set[frozenset]:
    groups = {node: frozenset([node]) for node in range(num_nodes)}
    for src, dst in edges:
        groups |= dict.fromkeys(groups[src] | groups[dst], groups[src] | groups[dst])
    return set(groups.values())


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(1, 600), st.floats(0, 1), st.integers(5, 10), st.integers(0, 1000))
def test_shared_signatures_exceed_slack_for_sets_at_threshold(
    num_shared, split_ratio, threshold_tenths, seed
):
    similarity = Similarity(threshold=Fraction(threshold_tenths, 10))
    num_differing = int(num_shared / similarity.threshold) - num_shared
    elements = np.random.default_rng(seed).integers(
        0, 2**64, num_shared + num_differing, np.uint64
    )
    num_left_only = int(num_differing * split_ratio)
    left_signatures, right_signatures = map(
        similarity.signatures,
        (elements[: num_left_only + num_shared], elements[num_left_only:]),
    )

    assert any(
        len(np.intersect1d(a, b)) > slack
        for slack, a in left_signatures
        for _, b in right_signatures
    )


def test_tree_finds_all_similar_pairs_and_prunes_most_others():
    sets = [STRICT_SIMILARITY.shingles(text.encode()) for text in TEXTS]
    expected = find_similar_pairs(TEXTS, STRICT_SIMILARITY)
    spanning_forest = list(
        similar_sets(sets, STRICT_SIMILARITY.threshold, np.arange(len(sets)))
    )
    tree = CountVectorTree(sets, STRICT_SIMILARITY.threshold)
    num_candidates = sum(len(left) for _, left in tree.candidates(np.arange(len(sets))))

    assert sorted(similar_sets(sets, STRICT_SIMILARITY.threshold)) == expected
    assert components(len(sets), spanning_forest) == components(len(sets), expected)
    assert len(spanning_forest) == len(sets) - len(components(len(sets), expected))
    assert num_candidates < 2 * len(expected)


@pytest.mark.parametrize(
    ("similarity", "tile_shingles"), [(Similarity(), 10**6), (STRICT_SIMILARITY, 1500)]
)
def test_groups_match_brute_force_with_and_without_tiling(
    spark, similarity, tile_shingles
):
    documents = [
        *enumerate(random.Random(1).sample(TEXTS, len(TEXTS))),
        *EDGE_CASE_DOCUMENTS,
    ]
    groups = near_duplicate_groups(
        make_documents_df(spark, documents), similarity, tile_shingles
    )

    expected = Counter()
    for group in components(
        len(documents), find_similar_pairs([text for _, text in documents], similarity)
    ):
        members = sorted(
            (documents[n] for n in group), key=lambda row: (row[0] is None, row[0])
        )
        expected.update(
            (
                doc_id,
                len(shingle_set(text, similarity.words)),
                members[0][0],
                len(group),
                not index,
            )
            for index, (doc_id, text) in enumerate(members)
        )
    assert count_values(groups, *groups.columns) == expected


def test_similar_pairs_returns_all_edges_between_distinct_shingle_sets(spark):
    pairs, membership = similar_pairs(
        make_documents_df(spark, list(enumerate(TEXTS))), STRICT_SIMILARITY, 2500
    )

    sets = [shingle_set(text, 3) for text in TEXTS]
    representative_ids = [sets.index(shingles) for shingles in sets]
    assert count_values(membership, "doc_id", "representative_id") == Counter(
        enumerate(representative_ids)
    )
    assert count_values(pairs, "left_id", "right_id") == Counter(
        (i, j)
        for i, j in find_similar_pairs(TEXTS, STRICT_SIMILARITY)
        if (i, j) == (representative_ids[i], representative_ids[j])
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    near_duplicate = replace_words(generate_text(905, 30_000), 20, 1)
    docs = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (950, near_duplicate), (None, near_duplicate)]
    )
    deduplicated = drop_near_duplicates(docs)

    assert deduplicated.columns == docs.columns
    assert count_values(deduplicated, "doc_id", "text") == Counter(
        set(EDGE_CASE_DOCUMENTS)
    )


def test_rejects_inexact_threshold():
    with pytest.raises(ValueError):
        Similarity(threshold=0.8)
