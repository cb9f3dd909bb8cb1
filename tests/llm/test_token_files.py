from collections import Counter
from itertools import accumulate

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from funnelmart.llm.token_files import (
    DICTIONARY_FILE,
    read_token_files,
    write_token_files,
)
from funnelmart.llm.tokenization import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    encode_documents,
)

SHORT_DOCUMENTS = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(800, 0, -1)]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load("word_bpe_49k.json", 2)


def test_round_trip_preserves_all_rows_in_doc_id_order(spark, vocabulary, tmp_path):
    documents = [*SHORT_DOCUMENTS, *EDGE_CASE_DOCUMENTS]
    output_dir = str(tmp_path / "token files")
    write_token_files(make_documents_df(spark, documents), vocabulary, output_dir)
    rows = read_token_files(spark, output_dir).orderBy("start").collect()

    expected = zip(documents, encode_documents(vocabulary, documents))
    assert Counter((row.doc_id, bytes(row.ids)) for row in rows) == Counter(
        (doc_id, token_ids.tobytes()) for (doc_id, _), token_ids in expected
    )
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert read_token_files(spark, output_dir, col("doc_id") == 77).collect() == [
        rows[doc_ids.index(77)]
    ]
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, documents), vocabulary, output_dir)


def test_dictionary_improves_compression_and_mismatch_is_rejected(
    spark, vocabulary, tmp_path
):
    total_bytes = {}
    for sample_size in (0, 800):
        write_token_files(
            make_documents_df(spark, SHORT_DOCUMENTS),
            vocabulary,
            f"file:{tmp_path}/{sample_size}",
            sample_size,
        )
        total_bytes[sample_size] = sum(
            file.stat().st_size for file in tmp_path.glob(f"{sample_size}/*.tokens")
        )
    assert total_bytes[800] < 0.85 * total_bytes[0]

    (tmp_path / "800" / DICTIONARY_FILE).write_bytes(b"")
    with pytest.raises(PythonException, match="not written with the dictionary"):
        read_token_files(spark, f"{tmp_path}/800").collect()


def test_empty_input_writes_empty_index(spark, vocabulary, tmp_path):
    write_token_files(
        make_documents_df(spark, []), vocabulary, str(tmp_path / "tokens")
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
