"""Tests for toxicity scoring. The insults are synthetic test data and do not target anyone."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from funnelmart.llm.abuse_context import EvidenceExtractor
from funnelmart.llm.lexicon import Lexicon, Matcher, allowed_edits
from funnelmart.llm.toxicity import (
    PRIOR_WEIGHTS,
    ToxicityModel,
    sample_labelled_examples,
    train_toxicity_model,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    count_values,
    make_documents_df,
    generate_text,
)

LEXICON = Lexicon(
    frozenset({"idiot", "worthless", "scum*"}), benign=frozenset({"idiom"})
)
WORDS = st.text("ab", min_size=1, max_size=11)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def score_texts(spark, model: ToxicityModel, texts) -> list[float]:
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    rows = docs_df.select("doc_id", model.score(col("text"))).collect()
    return [score for _, score in sorted(rows)]


@settings(deadline=None, database=None)
@given(
    st.frozensets(WORDS, max_size=8), st.frozensets(WORDS, max_size=2), st.lists(WORDS)
)
def test_automaton_matches_brute_force_edit_distance(terms, stems, words):
    matcher = Matcher(Lexicon(terms | {f"{stem}*" for stem in stems}))
    for word in [*words, *(term[1:] + "a" for term in terms)]:
        candidates = [(edit_distance(word, term), term) for term in terms]
        candidates += [(0, f"{stem}*") for stem in stems if word.startswith(stem)]
        matches = [
            (edits, term) for edits, term in candidates if edits <= allowed_edits(term)
        ]
        assert matcher.match(word) == min(matches, default=None)


def test_misspelled_abuse_scores_high_and_quoted_abuse_scores_low(spark):
    abusive_texts = [
        "What an IDIOT.",
        "you idi0t",
        "utterly wortless",
        "scumbags and id*ots",
        "you idiott",
    ]
    benign_texts = [
        'The note read "you worthless idiot" and was reported.',
        "Someone called the referee an idiot.",
        "> you idiot\nPlease keep this forum civil.",
        "You know that idiom.",
    ]
    scores = score_texts(spark, ToxicityModel(LEXICON), abusive_texts + benign_texts)

    assert [score >= 0.7 for score in scores] == [True] * len(abusive_texts) + [
        False
    ] * len(benign_texts)


def test_evidence_counts_trailing_match_and_cluster_density():
    extractor = EvidenceExtractor(LEXICON)
    filler = generate_text(1, 30_000)
    assert extractor.evidence(f"{filler} idiot").sure == 1
    assert extractor.evidence(f"idiot {filler} idiot").densest_cluster == 1
    assert extractor.evidence(f"{filler} idiot idiot").densest_cluster == 2


def test_learns_terms_and_stems_without_overfitting_to_duplicated_text(spark):
    insults = ["zorblat", "quaxel", "quaxing", "quaxo", "quaxum"]
    rows = [
        (f"{generate_text(n, 30)} zorblan {generate_text(-n, 3)}", False)
        for n in range(300)
    ]
    rows += [
        (f"{generate_text(n, 20)} {insults[n % 5]} {generate_text(n + 99, 9)}", True)
        for n in range(300, 360)
    ]
    rows += [("an ordinary sentence, zorblat", True)] * 50 + [
        (None, False),
        ("unlabelled", None),
    ]
    model = train_toxicity_model(
        spark.createDataFrame(rows, "text string, toxic boolean")
    )

    assert model.lexicon == Lexicon(
        frozenset({"zorblat", "quax*"}), frozenset({"zorblan"})
    )
    texts = [
        f"{generate_text(999, 30)} {word}"
        for word in ("z0rblat", "quaxish", "zorblan", "ordinary")
    ]
    scores = score_texts(
        spark, model, texts + [text for _, text in EDGE_CASE_DOCUMENTS]
    )
    assert min(scores[:2]) >= 0.7 > max(scores[2:]) and min(scores) >= 0


def test_labelled_examples_skip_nulls_and_resolve_conflicts_as_toxic(spark):
    docs_df = make_documents_df(
        spark, [(1, "one"), (2, "two"), (3, "three"), (None, "none")]
    )
    rows = [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (4, 1)]
    labels_df = spark.createDataFrame(rows, "doc_id long, toxic int")

    assert sorted(
        count_values(
            sample_labelled_examples(docs_df, labels_df), "text", "toxic"
        ).elements()
    ) == [
        ("one", True),
        ("two", False),
    ]


def test_empty_training_set_falls_back_to_known_terms_and_prior_weights(spark):
    model = train_toxicity_model(
        spark.createDataFrame([], "text string, toxic boolean"), ["Idiot"]
    )
    assert model == ToxicityModel(Lexicon(frozenset({"idiot"})), PRIOR_WEIGHTS)
