import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from funnelmart.llm.kneser_ney import ALPHABET, probabilities
from funnelmart.llm.language_id import drop_rejected, train_language_identifier
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    count_values,
    make_documents_df,
    generate_text,
)

# Two synthetic languages that share most of their letters.
LANGUAGES = {"aa": SYLLABLES, "bb": "ab ed if og uh ak el im ön üp".split()}


def make_examples_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").coalesce(2)


def predict_languages(spark, identifier, texts):
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    rows = docs_df.select("doc_id", identifier.predict(col("text"))).collect()
    return [prediction for _, prediction in sorted(rows)]


def kneser_ney_bits(training_text: str, text: str, order: int) -> float:
    """Compute cross-entropy in bits with a dictionary-based reference Kneser-Ney model."""

    def extract_ngrams(raw_text: str) -> list[str]:
        padded = (
            " " * (order - 1)
            + " ".join(re.findall(r"[^\W\d_]+", raw_text.lower()))
            + " "
        )
        return [
            padded[start : start + order] for start in range(len(padded) - order + 1)
        ]

    counts = {order: Counter(extract_ngrams(training_text))}
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(ngram[1:] for ngram in counts[size + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / ALPHABET
        ngram_counts = counts[len(ngram)]
        n1, n2 = (1 + list(ngram_counts.values()).count(n) for n in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        successor_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        backoff_mass = discount * len(successor_counts) * probability(ngram[1:])
        return (max(ngram_counts[ngram] - discount, 0) + backoff_mass) / sum(
            successor_counts
        )

    return -sum(math.log2(probability(ngram)) for ngram in extract_ngrams(text)) / len(
        extract_ngrams(text)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (lang, generate_text(n, 60, syllables))
        for lang, syllables in LANGUAGES.items()
        for n in range(100)
    ]
    invalid_rows = [(None, "qqq xxx"), ("cc", None), ("cc", "123")]
    return train_language_identifier(
        make_examples_df(spark, rows + invalid_rows), max_ngrams=2000
    )


def test_cross_entropy_matches_reference_implementation(spark):
    training_text = generate_text(1, 300)
    texts = [generate_text(2, 30), " Bade,  FI-go 12 é", "x"]
    identifier = train_language_identifier(
        make_examples_df(spark, [("aa", training_text)])
    )

    assert [
        row.cross_entropy for row in predict_languages(spark, identifier, texts)
    ] == pytest.approx(
        [kneser_ney_bits(training_text, text, 4) for text in texts], rel=1e-5
    )


def test_pruned_model_respects_max_ngrams_and_sums_to_one(identifier):
    letters = sorted(set(" ".join(SYLLABLES)))
    assert sum(len(model.discounted.hashes) for model in identifier.models) <= 2000
    for context in ("   ", "bad", "zzb"):
        ngrams = np.array(
            [[*map(ord, context + next_char)] for next_char in [*letters, "z"]],
            np.uint32,
        )
        *seen_probs, unseen_prob = probabilities(identifier.models, ngrams)[0]
        assert sum(seen_probs) + unseen_prob * (
            ALPHABET - len(letters)
        ) == pytest.approx(1, abs=1e-5)


def test_identifies_unseen_texts_and_rejects_unknown_languages(spark, identifier):
    known_texts = [
        generate_text(500 + n, 8, syllables)
        for syllables in LANGUAGES.values()
        for n in range(20)
    ]
    unknown_texts = ["это другой язык", "qzx wvq jk"]
    *known_predictions, cyrillic, noise = predict_languages(
        spark, identifier, known_texts + unknown_texts
    )

    assert [row.lang_pred for row in known_predictions] == ["aa"] * 20 + ["bb"] * 20
    assert all(row.score > 0.9 and not row.rejected for row in known_predictions)
    assert cyrillic.rejected and noise.rejected and noise.lang_pred in LANGUAGES


def test_texts_without_letters_are_undetermined_and_dropped(spark, identifier):
    rows = predict_languages(spark, identifier, [None, "", "12 + 34!", "́😀"])
    assert {tuple(row) for row in rows} == {("und", 0.0, None, True)}

    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS[:-1])
    accepted_df = drop_rejected(docs_df, identifier)
    assert accepted_df.columns == docs_df.columns
    assert count_values(accepted_df, "doc_id") == Counter(
        [(905,), (906,), (906,), (907,), (907,), (None,)]
    )


def test_ties_are_broken_alphabetically(spark):
    identifier = train_language_identifier(
        make_examples_df(spark, [("bb", "same"), ("aa", "same")])
    )
    assert predict_languages(spark, identifier, ["same"])[0][:2] == ("aa", 0.5)


def test_empty_training_set_rejects_only_texts_without_letters(spark):
    rows = predict_languages(
        spark, train_language_identifier(make_examples_df(spark, [])), ["text", None]
    )
    assert [tuple(row) for row in rows] == [
        ("und", 0.0, None, False),
        ("und", 0.0, None, True),
    ]
