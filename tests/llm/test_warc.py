"""Tests for writing, indexing and reading WARC archives. Pages, URLs and archive corruption are synthetic."""

import base64
import gzip
import hashlib
import io
from collections import Counter
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from funnelmart.llm.run_merge import loser_tree_merge
from funnelmart.llm.warc import (
    index_archives,
    read_payloads,
    resolve_revisits,
    write_archives,
)
from funnelmart.llm.warc_records import Record, escape_url, read_records, url_key
from tests.llm.corpora import count_values, generate_text

SCHEMA = "page_id long, url string, html string, payload timestamp"
PAGES = [
    (1, "http://a.example/", "<p>é\r\n\r\nWARC/1.1\r\n\r\n</p>", None),
    (2, "http://b.example/x y\r\nWARC-Type: revisit", generate_text(1, 40_000), None),
    (3, None, None, None),
    (4, "", "", None),
    (5, "not a url", "twice", None),
    (5, "not a url", "twice", None),
    (None, "http://c.example/", "twice", None),
    *(
        (
            n,
            "https://WWW.hot.example/",
            f"v{n % 3}",
            datetime(2400 - n, 1, 1, tzinfo=UTC),
        )
        for n in range(10, 310)
    ),
]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.text("abc", max_size=3)).map(sorted), max_size=11))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(loser_tree_merge(list(map(iter, runs)))) == sorted(sum(runs, []))


def test_loser_tree_rejects_unsorted_run():
    with pytest.raises(ValueError, match="out of order"):
        list(loser_tree_merge([iter("ba")]))


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://me@WWW.Example.com:443/A?y=2&x=1#top", "com,example)/a?x=1&y=2"),
        ("http://m.example.com:8080", "com,example,m:8080)/"),
        ("http://[broken/é b", "[broken)/%c3%a9%20b"),
        ("", ")/"),
    ],
)
def test_url_key_returns_canonical_surt_form(url, key):
    assert url_key(escape_url(url)) == key


def test_round_trip_preserves_pages_and_index_is_globally_sorted(spark, tmp_path):
    archive_dir = str(tmp_path / "crawl")
    write_archives(
        spark.createDataFrame(PAGES, SCHEMA).repartition(3), archive_dir, col("payload")
    )
    index_df = index_archives(spark, archive_dir, run_lines=17, part_lines=20)

    expected_records = Counter()
    expected_payloads = Counter()
    for page_id, _, html, _ in PAGES:
        payload = (html or "").encode()
        original_id = min(
            page[0] for page in PAGES if (page[2] or "") == (html or "") and page[0]
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        expected_records[page_id, len(payload), digest, *type_and_reference] += 1
        expected_payloads[page_id, payload] += page_id == original_id
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert count_values(resolve_revisits(index_df), *columns) == expected_records
    assert (
        count_values(read_payloads(index_df, archive_dir), "page_id", "payload")
        == expected_payloads
    )

    captures = (
        index_df.orderBy("part", "position").select("url_key", "timestamp").collect()
    )
    assert captures == sorted(captures)
    assert max(count_values(index_df, "part").values()) < 50
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: ") == len(PAGES)


def test_rejects_truncated_record():
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(io.BytesIO(Record({}, b"block").compressed(1)[:-3])))


def test_rejects_archive_with_missing_records(spark, tmp_path):
    write_archives(spark.createDataFrame(PAGES[:1], SCHEMA), str(tmp_path / "crawl"))
    next(tmp_path.glob("crawl/*.warc.gz")).write_bytes(b"")

    with pytest.raises(PythonException, match="0 of its 1 records"):
        index_archives(spark, str(tmp_path / "crawl"))


def test_empty_input_returns_empty_index(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "crawl"))
    assert (
        resolve_revisits(index_archives(spark, str(tmp_path / "crawl"))).collect() == []
    )
