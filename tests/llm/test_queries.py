"""Tests for the predefined queries against the sample corpus."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from funnelmart.llm import queries, sql
from funnelmart.llm.tokenization import Vocabulary
from tests.llm.corpora import count_values, encode_documents
from tests.llm.test_substring_dedup import deduplicate_by_brute_force
from tests.support.compare import assert_matches_sql, assert_tables_equal
from tests.support.faults import LARGE_DATA_CONF, configured


@pytest.fixture(scope="module")
def documents(sample_dir) -> list[tuple[int, str]]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_dedup, sql.EXACT_DUPLICATES),
        (queries.jaccard_join, sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["exact_dedup", "jaccard_join"],
)
def test_query_matches_reference_sql_with_salted_joins(
    spark, sample_dir, query, statement
):
    with configured(spark, LARGE_DATA_CONF):
        assert_matches_sql(query(spark, sample_dir), statement, sample_dir)


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    predictions = (
        queries.language_id(spark, sample_dir).join(labels_df, "doc_id").toPandas()
    )
    held_out = predictions[predictions.held_out]

    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert held_out.rejected.mean() < 0.02 and predictions.score.between(0, 1).all()


def test_detects_held_out_toxicity_without_label_leakage(spark, sample_dir, tmp_path):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    predictions = queries.toxicity(spark, sample_dir).toArrow()
    held_out = predictions.to_pandas().merge(labels).query("held_out")

    assert held_out.query("toxic == 1").predicted.mean() > 0.85
    assert held_out.query("toxic == 0").predicted.mean() < 0.02

    labels.loc[labels.doc_id.isin(held_out.doc_id), "toxic"] = 1
    pq.write_table(pa.Table.from_pandas(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_tables_equal(queries.toxicity(spark, str(tmp_path)), predictions)


def test_packing_is_within_one_percent_of_lower_bound(spark, sample_dir):
    pieces = queries.packing(spark, sample_dir).toPandas()
    lower_bound = max(pieces.length.sum() / 1024, (pieces.length > 512).sum())
    assert pieces.sequence_id.nunique() <= 1.01 * lower_bound


def test_token_files_match_tokenizer_output(spark, sample_dir, documents):
    encoded_docs = encode_documents(
        Vocabulary.load(queries.STORAGE_TOKENIZER, queries.EOS_TOKEN_ID), documents
    )
    stored_df = queries.token_files(spark, sample_dir)

    assert count_values(stored_df, *stored_df.columns) == Counter(
        (doc_id, start, len(token_ids), zlib.crc32(token_ids))
        for (doc_id, _), token_ids, start in zip(
            documents, encoded_docs, accumulate(map(len, encoded_docs), initial=0)
        )
    )


def test_substring_dedup_matches_brute_force(spark, sample_dir, documents):
    sizes = {doc_id: len(text.encode()) for doc_id, text in documents}
    result_df = queries.substring_dedup(spark, sample_dir)

    assert count_values(result_df, *result_df.columns) == Counter(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            num_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, num_spans in deduplicate_by_brute_force(
            documents, 200, keep_first=False
        )
    )


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir, documents
):
    benchmark_items = pq.read_table(f"{sample_dir}/benchmark.parquet")[
        "text"
    ].to_pylist()
    passages = [" ".join(item.lower().split()) for item in benchmark_items]
    texts = {doc_id: " ".join(text.lower().split()) for doc_id, text in documents}

    assert count_values(
        queries.decontamination(spark, sample_dir), "doc_id", "contaminated"
    ) == Counter(
        (doc_id, any(passage in text for passage in passages))
        for doc_id, text in texts.items()
    )
