"""Language identification by selecting the character model with the lowest cross-entropy.

Spark counts the n-grams in all labelled texts and derives Kneser-Ney estimates for each language.
A tenth of the texts is held out to calibrate the confidence score and the cross-entropy threshold
above which a text is rejected as not matching any known language.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    get,
    greatest,
    length,
    lit,
    ln,
    median,
    percentile,
    pmod,
    sqrt,
    substr,
    substring,
    transform,
    xxhash64,
)

from funnelmart.llm.arrays import byte_lengths, rebatch_by_bytes, slice_by_size
from funnelmart.llm.kneser_ney import CharacterModel, Grams, cross_entropies
from funnelmart.operators.joins import null_safe_join
from funnelmart.operators.reuse import with_pushdown_barrier
from funnelmart.scratch import workspace

UNDETERMINED = "und"
ORDER = 4
MAX_NGRAMS = 4_000_000
FALSE_REJECTION_RATE = 0.002
_CALIBRATION_SHARE = 10
_TEMPERATURES = (1.0, 2.0, 4.0, 8.0, 16.0, 32.0)
_BATCH_BYTES = 1024 * 1024
_MERGED_GRAMS = 500_000
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and cross-entropy thresholds, with a shared softmax temperature."""

    order: int
    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    limits: tuple[float, ...]
    temperature: float = _TEMPERATURES[0]

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` and ``rejected``.

        Null texts and texts without letters are labelled ``und``, scored 0 and rejected. All others
        get the best-matching language even if rejected, with ties broken alphabetically. If no
        language was trained, all texts are ``und`` and only those without letters are rejected.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._decided(ngrams) for ngrams in self._grams(texts)]
            )

        return arrow_udf(predict_batch, _PREDICTION_SCHEMA)(text)

    def measure(self, text: Column) -> Column:
        """Return a struct of per-language cross-entropies (``bits``) and normalised ``length``."""

        def measure_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    pa.StructArray.from_arrays(
                        [
                            list(cross_entropies(self.models, ngrams)),
                            np.diff(ngrams.bounds),
                        ],
                        ["bits", "length"],
                    )
                    for ngrams in self._grams(texts)
                ]
            )

        return arrow_udf(measure_batch, "bits array<double>, length long")(text)

    def _grams(self, texts: pa.Array) -> Iterator[Grams]:
        for row_slice in slice_by_size(byte_lengths(texts), _BATCH_BYTES):
            yield Grams.of(texts[row_slice], self.order)

    def _decided(self, ngrams: Grams) -> pa.Array:
        lengths = np.diff(ngrams.bounds)
        is_unknown = ~ngrams.has_letter | (not self.models)
        entropies = (
            cross_entropies(self.models, ngrams)
            if self.models
            else np.zeros((len(lengths), 1))
        )
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        # Characters are highly correlated, so scale the logits by the square root of the length.
        odds = np.exp(
            (min_entropy[:, None] - entropies)
            * np.sqrt(lengths)[:, None]
            / self.temperature
        )
        exceeds_threshold = min_entropy > np.array(self.limits or [np.inf])[best_idx]
        columns = {
            "lang_pred": pa.array([UNDETERMINED, *self.languages]).take(
                (best_idx + 1) * ~is_unknown
            ),
            "score": np.where(is_unknown, 0.0, 1 / odds.sum(axis=1)),
            "cross_entropy": pa.array(min_entropy, mask=is_unknown),
            "rejected": exceeds_threshold | ~ngrams.has_letter,
        }
        return pa.record_batch(columns).to_struct_array()


def train_language_identifier(
    examples: DataFrame,
    order: int = ORDER,
    max_ngrams: int = MAX_NGRAMS,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageIdentifier:
    """Train on all rows with a non-null ``lang`` and at least one letter in ``text``.

    The models keep at most ``max_ngrams`` n-grams in total. Rarer n-grams are pruned and their
    probability mass backs off to shorter contexts. ``false_rejection_rate`` is an approximate upper
    bound on the fraction of in-distribution texts rejected. Duplicate texts are counted every time
    and always fall on the same side of the calibration split.
    """
    labelled = examples.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(
        "lang",
        "text",
        (pmod(xxhash64("text"), lit(_CALIBRATION_SHARE)) == 0).alias("aside"),
    )
    with workspace(examples.sparkSession, "language") as scratch:
        counts = scratch.written(_count_ngrams(labelled, order))
        holdout_only_by_lang = dict(
            counts.groupBy("lang").agg(F.min("aside")).collect()
        )
        # If a language only has held-out texts, use them for training instead.
        is_holdout_only = col("lang").isin(
            [
                lang
                for lang, holdout_only in holdout_only_by_lang.items()
                if holdout_only
            ]
        )
        adjusted_counts = scratch.written(
            _add_continuation_counts(
                counts.filter(~col("aside") | is_holdout_only), order
            )
        )
        max_per_table = max_ngrams // (order * max(len(holdout_only_by_lang), 1))
        estimates = _discounted_probabilities(adjusted_counts, max_per_table).toArrow()

    languages = tuple(sorted(pc.unique(estimates["lang"]).to_pylist()))
    tables = (estimates.filter(pc.field("lang") == lang) for lang in languages)
    models = tuple(
        CharacterModel.of(
            table["gram"].to_pylist(), table["probability"].to_numpy(), order
        )
        for table in tables
    )
    identifier = LanguageIdentifier(order, languages, models, (np.inf,) * len(models))
    if not models:
        return identifier
    return _calibrate(
        identifier,
        labelled.filter(col("aside") & ~is_holdout_only),
        false_rejection_rate,
    )


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Filter out rows that the identifier rejects. Keeps all columns and does not shuffle."""
    return docs.filter(~identifier.predict(col("text"))["rejected"])


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count the highest-order n-grams by ``lang`` and holdout flag (``aside``)."""
    group_keys = ["lang", "aside", "gram"]

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by(group_keys, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.select([*group_keys, "n_sum"])

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            for lang, is_holdout in set(
                zip(batch["lang"].to_pylist(), batch["aside"].to_pylist())
            ):
                mask = pc.and_(
                    pc.equal(batch["lang"], lang), pc.equal(batch["aside"], is_holdout)
                )
                ngrams, counts = Grams.of(batch["text"].filter(mask), order).counts()
                key_columns = [
                    pa.repeat(value, len(ngrams)) for value in (lang, is_holdout)
                ]
                buffer.append(
                    pa.table([*key_columns, ngrams, counts], [*group_keys, "n"])
                )
            if sum(map(len, buffer)) > _MERGED_GRAMS:
                yield from merge_counts(buffer).to_batches()
                buffer = []
        if buffer:
            yield from merge_counts(buffer).to_batches()

    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, aside boolean, gram string, n long"
    )
    return partial_counts.groupBy(*group_keys).agg(F.sum("n").alias("n"))


def _add_continuation_counts(counts: DataFrame, order: int) -> DataFrame:
    """Add the lower-order n-grams, counting the distinct characters that precede each one."""
    suffixes = array(*(substring("gram", start, order) for start in range(1, order)))
    distinct_suffixes = counts.select(
        "lang", explode(suffixes).alias("gram")
    ).distinct()
    continuation_counts = distinct_suffixes.groupBy(
        "lang", substring("gram", 2, order)
    ).count()
    return counts.select("lang", "gram", "n").union(continuation_counts)


def _discounted_probabilities(counts: DataFrame, max_per_table: int) -> DataFrame:
    """Compute the discounted ``probability`` of each n-gram and prune the rare ones.

    An n-gram is kept if it accounts for at least ``1 / max_per_table`` of the total count for its
    language and order, which caps each such table at ``max_per_table`` entries.
    """
    with_size = counts.withColumn("size", length("gram"))
    n1 = count_if(col("n") == 1) + 1
    n2 = count_if(col("n") == 2) + 1
    table_stats = with_size.groupBy("lang", "size").agg(
        (n1 / (n1 + 2 * n2)).alias("discount"), F.sum("n").alias("total")
    )
    context_window = Window.partitionBy("lang", substr("gram", lit(1), col("size") - 1))
    with_context_totals = with_size.withColumn(
        "in_context", F.sum("n").over(context_window)
    )
    probability = (col("n") - col("discount")) / col("in_context")
    return (
        null_safe_join(with_context_totals, table_stats, ["lang", "size"])
        .filter(col("n") >= col("total") / max_per_table)
        .select("lang", "gram", probability.alias("probability"))
    )


def _calibrate(
    identifier: LanguageIdentifier, holdout: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    """Select the temperature that minimises log loss, and a rejection threshold per language.

    The threshold is a quantile of the language's own cross-entropies. Small samples make it too
    strict, so it is floored at the midpoint between their median and the median for the same texts
    under the second-best language.
    """
    scored = with_pushdown_barrier(holdout, measures=identifier.measure(col("text")))
    entropies = col("measures.bits")
    label_entropy = get(
        entropies, array_position(lit(list(identifier.languages)), col("lang")) - 1
    )
    runner_up_entropy = coalesce(get(array_sort(entropies), 1), 3 * label_entropy)

    def log_loss(temperature: float) -> Column:
        scale = sqrt("measures.length") / temperature
        odds = transform(entropies, lambda x: exp((array_min(entropies) - x) * scale))
        total = aggregate(odds, lit(0.0), lambda acc, x: acc + x)
        return F.sum((label_entropy - array_min(entropies)) * scale + ln(total))

    # Rounding keeps the cardinality low, so exact quantiles need little memory.
    midpoint = (
        median(F.round(label_entropy, 2)) + median(F.round(runner_up_entropy, 2))
    ) / 2
    threshold = greatest(
        percentile(F.round(label_entropy, 2), 1 - false_rejection_rate), midpoint
    )
    language_stats = (
        scored.filter(col("lang").isin(*identifier.languages))
        .groupBy("lang")
        .agg(
            threshold.alias("limit"),
            array(*map(log_loss, _TEMPERATURES)).alias("losses"),
        )
        .collect()
    )
    if not language_stats:
        return identifier
    thresholds = {row.lang: row.limit for row in language_stats}
    losses = np.sum([row.losses for row in language_stats], axis=0)
    return replace(
        identifier,
        limits=tuple(
            thresholds.get(lang, max(thresholds.values()))
            for lang in identifier.languages
        ),
        temperature=_TEMPERATURES[losses.argmin()],
    )
