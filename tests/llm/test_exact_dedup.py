from collections import Counter, defaultdict

import pytest

from funnelmart.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    count_values,
    make_documents_df,
    generate_text,
    uses_python_workers,
)

LONG = generate_text(1, 80)
DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    *((doc_id, "The Same") for doc_id in range(20, 50)),
    (50, "the sAME"),
    (1, "Émile"),
    (2, "émile"),
    (3, LONG + "a"),
    (4, LONG + "b"),
    (5, LONG.upper() + "b"),
    (None, LONG + "a"),
]


def groups() -> list[list]:
    ids_by_text = defaultdict(list)
    for doc_id, text in DOCUMENTS:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    return [
        sorted(ids, key=lambda n: (n is not None, n)) for ids in ids_by_text.values()
    ]


@pytest.mark.parametrize("sieve_words", [1, 1 << 18])
def test_keeps_one_row_with_max_id_regardless_of_prefilter_size(spark, sieve_words):
    actual = exact_duplicates(
        make_documents_df(spark, DOCUMENTS), sieve_words=sieve_words
    )

    assert count_values(actual, "doc_id", "keep_id", "group_size", "kept") == Counter(
        (doc_id, ids[-1], len(ids), rank == len(ids))
        for ids in groups()
        for rank, doc_id in enumerate(ids, 1)
    )


def test_drop_exact_duplicates_preserves_columns_and_avoids_python_workers(spark):
    docs = make_documents_df(spark, DOCUMENTS)
    deduplicated = drop_exact_duplicates(docs)

    assert deduplicated.columns == docs.columns
    assert count_values(deduplicated, "doc_id") == Counter(
        (ids[-1],) for ids in groups()
    )
    assert not uses_python_workers(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(make_documents_df(spark, [])).collect() == []
