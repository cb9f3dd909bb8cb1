import random
import re
from collections import Counter
from itertools import combinations

import pytest

from funnelmart.llm import decontamination
from funnelmart.llm.decontamination import (
    MatchConfig,
    benchmark_overlaps,
    contamination_report,
    drop_contaminated,
)
from funnelmart.operators.joins import lookup
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    count_values,
    make_documents_df,
    generate_text,
)
from tests.support.faults import LARGE_DATA_CONF, configured

BENCHMARK_TEXT = generate_text(1, 13)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def overlaps(doc_text: str | None, item_text: str | None) -> bool:
    """Check for overlap by brute force, comparing every word window at every alignment."""
    doc_words, item_words = (
        re.findall(r"\w+", (text or "").lower()) for text in (doc_text, item_text)
    )
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= offset + i < len(doc_words) and doc_words[offset + i] == w
            for i, w in enumerate(item_words)
        ]
        max_matches = max(
            (sum(matches[start : start + 13]) for start in range(len(matches))),
            default=0,
        )
        if len(item_words) >= 7 and max_matches >= min(11, len(item_words)):
            return True
    return False


def test_matches_with_two_substitutions_but_not_three(spark):
    patterns = [*combinations(range(13), 2), *combinations(range(13), 3)]
    documents = [
        (
            doc_id,
            " ".join(
                "zz" if i in replaced else w
                for i, w in enumerate(BENCHMARK_TEXT.split())
            ),
        )
        for doc_id, replaced in enumerate(patterns)
    ]
    report = contamination_report(
        make_documents_df(spark, documents),
        make_benchmark_df(spark, [(1, BENCHMARK_TEXT)]),
    )

    assert count_values(report, "doc_id", "contaminated") == Counter(
        (doc_id, len(replaced) == 2) for doc_id, replaced in enumerate(patterns)
    )


def test_overlaps_match_brute_force_with_frequent_random_matches(spark):
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices("abc", (4, 3, 1), k=rng.randint(0, 30))) for _ in range(90)
    ]
    documents = list(enumerate(texts[:70]))
    items = list(enumerate(texts[70:]))
    actual = benchmark_overlaps(
        make_documents_df(spark, documents), make_benchmark_df(spark, items)
    )

    expected = Counter(
        (d, i) for d, text in documents for i, item in items if overlaps(text, item)
    )
    assert 20 < len(expected) < 1000
    assert count_values(actual, "key.doc_id", "item_id") == expected


def test_report_matches_brute_force_when_seeds_have_many_contexts(spark):
    rng = random.Random(4)
    texts = [
        " ".join(rng.choices("abc", (4, 3, 1), k=rng.randint(0, 30))) for _ in range(90)
    ]
    documents = dict(enumerate(texts[:70]))
    items = dict(enumerate(texts[70:]))
    with configured(spark, LARGE_DATA_CONF):
        docs = make_documents_df(spark, list(documents.items()))
        benchmark = make_benchmark_df(spark, list(items.items()))
        report = contamination_report(docs, benchmark).collect()

    assert sorted(row.doc_id for row in report) == list(documents)
    assert 10 < sum(row.contaminated for row in report) < 60
    for row in report:
        matched_ids = [
            item_id
            for item_id, item in items.items()
            if overlaps(documents[row.doc_id], item)
        ]
        assert row.contaminated == bool(matched_ids)
        assert row.item_id in (matched_ids or [None])


def test_shared_template_does_not_cause_join_explosion(spark, monkeypatch):
    join_row_counts = []

    def counting_lookup(*args):
        df = lookup(*args)
        join_row_counts.append(df.count())
        return df

    monkeypatch.setattr(decontamination, "lookup", counting_lookup)
    texts = [
        (n, f"{generate_text(n, 10)} {BENCHMARK_TEXT} {generate_text(1000 + n, 10)}")
        for n in range(100, 500)
    ]
    report = contamination_report(
        make_documents_df(spark, texts[:200]), make_benchmark_df(spark, texts[200:])
    )

    assert count_values(report, "contaminated") == {(True,): 200}
    assert sum(join_row_counts) < 200 * 20


def test_drops_only_contaminated_rows_despite_duplicate_or_null_ids(spark):
    leaked_text = f"{generate_text(2, 40)} «{BENCHMARK_TEXT.upper().replace(' ', ', ')}» {generate_text(3, 40)}"
    docs = make_documents_df(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (1, leaked_text),
            (1, leaked_text),
            (907, leaked_text),
            (None, leaked_text),
        ],
    )
    benchmark = make_benchmark_df(
        spark,
        [(None, BENCHMARK_TEXT), (None, BENCHMARK_TEXT), (2, None), (3, ""), (4, "a")],
    )
    decontaminated = drop_contaminated(docs, benchmark)

    assert decontaminated.columns == docs.columns
    assert count_values(decontaminated, "doc_id", "text") == Counter(
        EDGE_CASE_DOCUMENTS
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        contamination_report(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, BENCHMARK_TEXT)]),
        ).collect()
        == []
    )
    report = contamination_report(
        make_documents_df(spark, [(1, BENCHMARK_TEXT)]), make_benchmark_df(spark, [])
    )
    assert [tuple(row) for row in report.collect()] == [(1, False, 0, None)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask finds"):
        MatchConfig(masks=("111111",))
