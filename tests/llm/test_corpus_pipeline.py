from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    count_values,
    replace_words,
    make_documents_df,
    generate_text,
)

CLEAN_DOCUMENTS = [(doc_id, generate_text(doc_id, 120)) for doc_id in range(100)]
PASSAGE = generate_text(500, 30)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark = spark.createDataFrame(
        [(1, PASSAGE), (None, None)], "item_id long, text string"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    injected_documents = [
        (200, "это совсем другой язык"),
        (201, CLEAN_DOCUMENTS[1][1].upper()),
        (202, replace_words(CLEAN_DOCUMENTS[2][1], 1, 0)),
        (203, f"{generate_text(203, 90)} {replace_words(PASSAGE, 2, 0)}"),
    ]
    lang = when(col("doc_id").between(0, 90), "aa")
    docs = make_documents_df(
        spark, [*CLEAN_DOCUMENTS, *injected_documents, *EDGE_CASE_DOCUMENTS[:-1]]
    ).withColumn("lang", lang)
    removed_ids = {
        "language_id": [200, 900, 901, 902, 903, 904, None],
        "exact_dedup": [1, 906],
        "near_dedup": [202],
        "decontamination": [203],
    }
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        filtered = spark.read.parquet(f"{folder}/{name}")
        assert filtered.dtypes == docs.dtypes
        assert count_values(filtered, "doc_id") + Counter(
            zip(removed_ids[name])
        ) == count_values(docs, "doc_id"), name
        docs = filtered

    assert count_values(
        packing_stage(spark, docs, folder).filter("piece = 0"), "doc_id"
    ) == count_values(docs, "doc_id")


def test_empty_input_returns_no_rows(spark, folder):
    make_documents_df(spark, []).withColumn("lang", lit("aa")).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).collect() == []
