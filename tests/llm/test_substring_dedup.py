import random
from collections import Counter, defaultdict
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelmart.llm.substring_dedup import remove_duplicate_substrings
from funnelmart.llm.suffix_array import longest_previous_factors, suffix_order
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text


def deduplicate_by_brute_force(documents, min_bytes: int, keep_first: bool) -> Counter:
    """Return the expected (doc_id, kept bytes, removed span count) of each row as a Counter."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    occurrences_by_substring = defaultdict(list)
    candidate_rows = set(rows) if keep_first else rows
    for row in sorted(candidate_rows, key=lambda row: (row[0] is None, row[0] or 0)):
        for start in range(len(row[1]) - min_bytes + 1):
            occurrences_by_substring[row[1][start : start + min_bytes]].append(
                (row, start)
            )
    removal_masks = {row: np.zeros(len(row[1]), bool) for row in rows}
    for occurrences in occurrences_by_substring.values():
        for row, start in occurrences[keep_first:] if len(occurrences) > 1 else ():
            removal_masks[row][start : start + min_bytes] = True
    return Counter(
        (
            row[0],
            np.frombuffer(row[1], np.uint8)[~removal_masks[row]].tobytes(),
            sum(is_removed for is_removed, _ in groupby(removal_masks[row].tolist())),
        )
        for row in rows
    )


def outcome(result_df) -> Counter:
    return Counter(
        (row.doc_id, bytes(row.kept), len(row.spans)) for row in result_df.collect()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(b"\0a\xff"), min_size=21, max_size=70), st.integers(1, 20)
)
def test_longest_previous_factors_match_brute_force(values, depth):
    data = bytes(values)
    suffixes = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    order, lcp = suffix_order(
        np.frombuffer(data, np.uint8), np.arange(len(suffixes)), depth
    )

    assert [suffixes[start] for start in order] == sorted(suffixes)
    assert longest_previous_factors(order, lcp, 1).tolist() == [
        max(
            (len(commonprefix([suffixes[start], other])) for other in suffixes[:start]),
            default=0,
        )
        for start in order
    ]


@pytest.mark.parametrize("keep_first", [True, False])
def test_removes_duplicates_at_min_length_and_within_document(spark, keep_first):
    passage = generate_text(1, 100)
    other_passage = generate_text(2, 100)
    documents = [
        *EDGE_CASE_DOCUMENTS,
        (1, f"<{passage[:200]}>"),
        (2, f"[{passage[:200]}]{other_passage[:199]}#"),
        (3, f"({other_passage[:199]})"),
        (4, passage[:120]),
        (5, passage[120:300]),
        (6, "z" * 200),
        (7, "y" * 201),
        (8, "é😀" * 9000),
        (9, f"{generate_text(3, 50)}|{generate_text(4, 50)}/{generate_text(3, 50)}"),
        (None, passage),
    ]
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, documents), keep_first=keep_first
    )

    assert outcome(result_df) == deduplicate_by_brute_force(documents, 200, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_splitting_oversized_buckets_preserves_results(spark, keep_first):
    rng = random.Random(1)
    shared_text = generate_text(1, 12)
    documents = [
        (
            doc_id,
            "".join(
                rng.choices(
                    [
                        shared_text,
                        shared_text[:35],
                        "ab" * 20,
                        generate_text(doc_id, 2),
                    ],
                    k=4,
                )
            ),
        )
        for doc_id in range(150)
    ]
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, documents), 40, keep_first, bucket_bytes=600
    )

    assert outcome(result_df) == deduplicate_by_brute_force(documents, 40, keep_first)


@pytest.mark.parametrize("bucket_bytes", [600, 1_000_000])
def test_duplicate_rows_are_emptied_without_keep_first(spark, bucket_bytes):
    duplicate_text = generate_text(1, 60)
    unique_text = generate_text(2, 60)
    docs_df = make_documents_df(
        spark, [(1, duplicate_text), (1, duplicate_text), (2, unique_text)]
    )
    result_df = remove_duplicate_substrings(
        docs_df, 40, keep_first=False, bucket_bytes=bucket_bytes
    )

    assert outcome(result_df) == {(1, b"", 1): 2, (2, unique_text.encode(), 0): 1}


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []
