"""Lexicon-based toxicity scoring that tolerates misspellings and down-weights quoted text.

Spark selects the words and stems associated with toxic examples, regardless of language. Tasks
match texts against these terms (``lexicon``) and weight each match by its context
(``abuse_context``). A logistic regression model converts the resulting features into a score.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    get,
    left,
    length,
    lit,
    ln,
    lower,
    posexplode_outer,
    regexp_extract_all,
    xxhash64,
)

from funnelmart.llm.abuse_context import WORD_PATTERN, Evidence, EvidenceExtractor
from funnelmart.llm.documents import text_or_empty
from funnelmart.llm.lexicon import STEM_WILDCARD, Lexicon, Matcher
from funnelmart.scratch import workspace

MAX_EXAMPLES = 20_000
MAX_TERMS = 20_000
STEM_LENGTHS = range(4, 8)
# Term selection thresholds: toxic-to-clean frequency ratio and log-likelihood ratio.
MIN_LIFT = 25
MIN_EVIDENCE = 10
# Weights fall back to these priors when the data has no signal, e.g. no quotes or misspellings.
PRIOR_WEIGHTS = (
    -3.0,
    *Evidence(
        sure=6,
        stemmed=5,
        doubtful=2.5,
        addressed=2.5,
        densest_cluster=1.5,
        quoted=0,
        length=0,
    ),
)
_PRIOR_STRENGTH = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and feature weights. The default weights work without training."""

    lexicon: Lexicon
    weights: tuple[float, ...] = PRIOR_WEIGHTS

    def score(self, text: Column) -> Column:
        """Return a score from 0 (clean) to 1 (toxic). Null or empty text has no lexicon matches."""

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for features in _extract_features(self.lexicon, batches):
                yield pa.array(_sigmoid(features @ self.weights))

        return arrow_udf(score_batches, "double")(text)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``text`` and ``toxic`` for up to ``max_examples`` labelled ids, sampled by hash.

    Null ids and labels are ignored. An id with multiple labels is toxic if any label is toxic.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )


def train_toxicity_model(
    examples: DataFrame,
    known_terms: Iterable[str] = (),
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train on ``text`` and boolean ``toxic`` columns, adding learned terms to ``known_terms``.

    The lexicon is built from all examples, and the weights are fitted on at most
    ``max_examples``. If either class is missing, the lexicon contains only the known terms.
    """
    with workspace(examples.sparkSession, "toxicity") as scratch:
        examples = scratch.written(
            examples.select(text_or_empty().alias("text"), "toxic").dropna()
        )
        word_counts = scratch.written(_count_word_contexts(examples))
        terms = _select_toxic_terms(word_counts) | {
            term.lower() for term in known_terms
        }
        lexicon = Lexicon(terms, _select_benign_words(word_counts, terms))

        def featurize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(list(features))
                for features in _extract_features(lexicon, batches)
            )

        features = arrow_udf(featurize_batches, "array<double>")("text").alias(
            "features"
        )
        training_df = examples.select(
            features, "toxic", xxhash64("text").alias("order")
        )
        sample = training_df.orderBy("order", "toxic").limit(max_examples).collect()
    matrix = np.array([row.features for row in sample]).reshape(-1, len(PRIOR_WEIGHTS))
    return ToxicityModel(
        lexicon,
        _fit_logistic_regression(matrix, np.array([row.toxic for row in sample])),
    )


def _extract_features(
    lexicon: Lexicon, batches: Iterable[pa.Array]
) -> Iterator[np.ndarray]:
    extractor = EvidenceExtractor(lexicon)
    for texts in batches:
        yield np.array([extractor.evidence(text.as_py()).features() for text in texts])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _count_word_contexts(examples: DataFrame) -> DataFrame:
    """Count the distinct contexts of each ``word`` in ``toxic`` and ``clean`` texts.

    A context is the previous and next word, so duplicate texts or lines do not inflate the counts.
    """
    words = regexp_extract_all(lower("text"), lit(f"(?U){WORD_PATTERN}"), 0)
    tokens = examples.select("toxic", words.alias("words")).select(
        "*", posexplode_outer("words").alias("place", "word")
    )
    context_hash = F.hash(*(get("words", col("place") + offset) for offset in (-1, 1)))
    contexts = (
        tokens.filter("word IS NOT NULL")
        .select("word", "toxic", context_hash)
        .distinct()
    )
    return contexts.groupBy("word").agg(
        count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean")
    )


def _select_toxic_terms(word_counts: DataFrame) -> frozenset[str]:
    """Select toxic words and stems by lift and log-likelihood ratio.

    A stem's toxic count excludes its most frequent word. Selected stems replace terms they cover.
    """
    total_toxic, total_clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return frozenset()
    stem_candidates = word_counts.withColumn("length", explode(lit(list(STEM_LENGTHS))))
    stem_counts = (
        stem_candidates.filter(length("word") >= col("length"))
        .groupBy(concat(left("word", "length"), lit(STEM_WILDCARD)).alias("word"))
        .agg(
            (F.sum("toxic") - F.max("toxic")).alias("toxic"),
            F.sum("clean").alias("clean"),
        )
    )
    toxic, clean = col("toxic"), col("clean")
    pooled_rate = (toxic + clean) / (total_toxic + total_clean)
    llr = sum(
        coalesce(count * ln(count / (pooled_rate * total)), lit(0))
        for count, total in ((toxic, total_toxic), (clean, total_clean))
    )
    significant_terms = word_counts.unionByName(stem_counts).filter(
        (toxic / total_toxic > MIN_LIFT * clean / total_clean) & (llr >= MIN_EVIDENCE)
    )
    top_terms = significant_terms.orderBy(llr.desc(), "word").limit(MAX_TERMS)
    terms = {row.word for row in top_terms.collect()}
    return frozenset(
        term
        for term in terms
        if not {term[:size] + STEM_WILDCARD for size in STEM_LENGTHS} - {term} & terms
    )


def _select_benign_words(
    word_counts: DataFrame, terms: frozenset[str]
) -> frozenset[str]:
    """Build an allowlist of the most frequent false-positive matches in clean texts.

    Words seen only once still count as matches, so that the weights generalize to unseen words.
    """

    def is_inexact_match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(Lexicon(terms))
        for batch in batches:
            words = batch.to_pylist()
            yield pa.array(
                [word not in terms and bool(matcher.match(word)) for word in words]
            )

    clean_words = word_counts.filter((col("clean") > 1) & (col("clean") > col("toxic")))
    false_positives = clean_words.filter(arrow_udf(is_inexact_match, "boolean")("word"))
    most_frequent = false_positives.orderBy(desc("clean"), "word").limit(MAX_TERMS)
    return frozenset(row.word for row in most_frequent.collect())


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit logistic regression with a Gaussian prior, using Newton's method with line search."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        penalty = _PRIOR_STRENGTH / 2 * np.sum((weights - PRIOR_WEIGHTS) ** 2)
        return np.sum(np.logaddexp(0, log_odds) - labels * log_odds) + penalty

    weights = np.array(PRIOR_WEIGHTS)
    for _ in range(50):
        scores = _sigmoid(features @ weights)
        gradient = features.T @ (scores - labels) + _PRIOR_STRENGTH * (
            weights - PRIOR_WEIGHTS
        )
        hessian = features.T * (scores * (1 - scores)) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(PRIOR_WEIGHTS)), gradient
        )
        weights = min(
            (weights - step / 2**halvings for halvings in range(12)), key=loss
        )
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.tolist())
