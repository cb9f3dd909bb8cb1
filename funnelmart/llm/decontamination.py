"""Finding benchmark passages in training documents, even where some words were replaced.

A spaced seed hashes the tokens under the ones of a mask and ignores those under its zeros (Ma,
Tromp and Li, "PatternHunter", 2002). Seeds of documents and benchmark items are joined, and each
hit is verified on the tokens around it. The masks are lossless: wherever the substitutions fall in
a window, some mask fits between them. So the result is that of comparing every window with every
other. Everything is a built-in expression.

Tokens are lower-cased runs of letters and digits, so case, spacing and punctuation do not matter.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from funnelmart.llm.documents import (
    BROADCAST_BYTES,
    document_key,
    text_or_empty,
    drop_by_key,
)
from funnelmart.operators.joins import lookup
from funnelmart.operators.reuse import with_pushdown_barrier
from funnelmart.operators.sieve import build_bloom_filter, probe_bloom_filter
from funnelmart.scratch import Workspace, workspace, written

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, symbol in enumerate(mask) if symbol == "1"]


@dataclass(frozen=True)
class MatchConfig:
    """An overlap is ``window`` aligned positions, all but ``substitutions`` with equal tokens.

    An item with fewer tokens than that must occur whole. One that is shorter than every mask
    cannot be told from chance and matches nothing.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self) -> None:
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(replaced) for positions in placements):
                raise ValueError(
                    f"No mask finds a window with substitutions at {replaced}."
                )

    @property
    def shortest_mask(self) -> int:
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """How far before a seed a window that holds it can start."""
        return self.window - self.shortest_mask


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """One row per document ``key`` and ``item_id`` that overlap.

    ``first_token`` and ``last_token`` are the positions of the first and last verified seed in the
    document, and ``equal_tokens`` is the best count in one window. Repeated rows on either side
    give one row; an item without an id still counts. A passage that many documents and many items
    share gives a row for each pair; :func:`contamination_report` avoids making them.
    """
    with workspace(docs.sparkSession, "seeds") as scratch:
        candidates, item_seeds = _seed_tables(docs, benchmark, matching, scratch)
        overlaps = (
            _verify_candidates(candidates, item_seeds, matching)
            .groupBy("key", "item_id")
            .agg(
                F.min("position").alias("first_token"),
                F.max("position").alias("last_token"),
                F.max("equal_tokens").alias("equal_tokens"),
            )
        )
        return written(overlaps, "benchmark-overlaps")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """For each row: ``doc_id``, whether it is ``contaminated``, and one overlap that shows it.

    The overlap is the ``equal_tokens`` of a window and its ``item_id``: 0 and null for a clean row.
    Null and empty texts are clean, as is every row if the benchmark is empty.
    """
    return (
        docs.select(document_key().alias("key"))
        .join(_find_contaminated(docs, benchmark, matching), "key", "left")
        .select(
            "key.doc_id",
            col("equal_tokens").isNotNull().alias("contaminated"),
            coalesce("equal_tokens", lit(0)).alias("equal_tokens"),
            "item_id",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows that overlap no benchmark item, with all their columns."""
    return drop_by_key(docs, _find_contaminated(docs, benchmark, matching))


def _find_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Each contaminated ``key``, with the ``equal_tokens`` and ``item_id`` of one overlap.

    A hit is first verified in the commonest context that its seed has in the benchmark, which
    settles the documents that share a template with many items. Only the others meet every context.
    """

    def best_overlaps(candidates: DataFrame, item_seeds: DataFrame) -> DataFrame:
        best = F.max(struct("equal_tokens", "item_id")).alias("best")
        by_key = _verify_candidates(candidates, item_seeds, matching).groupBy("key")
        return by_key.agg(best).select("key", "best.*")

    with workspace(docs.sparkSession, "seeds") as scratch:
        candidates, item_seeds = _seed_tables(docs, benchmark, matching, scratch)
        contexts = scratch.written(
            item_seeds.groupBy("seed", "item_context", "needed").agg(
                count("*").alias("uses"), F.min("item_id").alias("item_id")
            )
        )
        most_used = F.max(struct("uses", "item_context", "needed", "item_id")).alias(
            "most_used"
        )
        commonest = (
            contexts.groupBy("seed").agg(most_used).select("seed", "most_used.*")
        )
        settled = scratch.written(best_overlaps(candidates, commonest))
        others = lookup(
            candidates, settled.select("key"), ["key"], "left_anti", BROADCAST_BYTES
        )
        return written(
            settled.union(best_overlaps(others, contexts)), "benchmark-leaks"
        )


def _seed_tables(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig, scratch: Workspace
) -> tuple[DataFrame, DataFrame]:
    """The documents' seeds that an item may have too, and the items' seeds, with their contexts."""
    needed = least(size("tokens"), lit(matching.window - matching.substitutions))
    item_seeds = scratch.written(
        _extract_seeds(benchmark, col("item_id"), matching).select(
            "seed",
            "item_id",
            _context(matching).alias("item_context"),
            needed.alias("needed"),
        )
    )
    # Nearly all of the corpus's seeds stop at the sieve, before a context is copied for them.
    seeds = _extract_seeds(docs, document_key().alias("key"), matching)
    passed = probe_bloom_filter(
        seeds, col("seed"), build_bloom_filter(item_seeds, col("seed"))
    ).filter("passes")
    candidates = passed.select(
        "seed", "key", "position", _context(matching).alias("context")
    )
    return scratch.written(candidates), item_seeds


def _verify_candidates(
    candidates: DataFrame, item_seeds: DataFrame, matching: MatchConfig
) -> DataFrame:
    """The hits that lie in an overlap, with its ``equal_tokens``."""
    hits = lookup(candidates, item_seeds, ["seed"], "inner", BROADCAST_BYTES)
    compared = with_pushdown_barrier(hits, equal_tokens=_max_window_matches(matching))
    return compared.filter(col("equal_tokens") >= col("needed"))


def _token_at(offset: int) -> Column:
    """The token at an offset from the current position; null outside the text."""
    return get("tokens", col("position") + offset)


def _extract_seeds(texts: DataFrame, owner: Column, matching: MatchConfig) -> DataFrame:
    """The ``seed`` of every mask at every ``position`` of ``tokens`` where it fits."""
    tokens = regexp_extract_all(lower(text_or_empty()), lit(TOKEN_PATTERN), 0)
    positions = texts.select(owner, tokens.alias("tokens")).withColumn(
        "position", explode(sequence(lit(0), size("tokens")))
    )
    seeds = (
        when(
            col("position") + len(mask) <= size("tokens"),
            xxhash64(lit(number), *map(_token_at, _mask_offsets(mask))),
        )
        for number, mask in enumerate(matching.masks)
    )
    return positions.withColumn("seed", explode(array(*seeds))).filter(
        "seed IS NOT NULL"
    )


def _context(matching: MatchConfig) -> Column:
    """The tokens of all windows that hold the seed at the current position."""
    return array(*map(_token_at, range(-matching.reach, matching.window)))


def _max_window_matches(matching: MatchConfig) -> Column:
    """The most equal tokens that any window of the two aligned contexts has."""
    equal_bits = sum(
        when(get("context", at) == get("item_context", at), 1 << at)
        .otherwise(0)
        .cast("long")
        for at in range(matching.reach + matching.window)
    )
    windows = [
        ((1 << matching.window) - 1) << start for start in range(matching.reach + 1)
    ]
    return greatest(
        lit(0), *(bit_count(equal_bits.bitwiseAND(bits)) for bits in windows)
    )
