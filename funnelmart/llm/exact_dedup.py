"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Texts are equal when they are identical after lower-casing A-Z; null counts as empty. A first scan
keeps two numbers per document. Only documents that share both with another one are normalised and
hashed in full. The survivors reach the second scan as a sieve of fixed size, so deciding this
shuffles no text. Everything is a built-in expression.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from funnelmart.llm.documents import BROADCAST_BYTES, document_id, text_or_empty
from funnelmart.operators.joins import lookup
from funnelmart.operators.reuse import with_pushdown_barrier
from funnelmart.operators.sieve import NUM_WORDS, build_bloom_filter, probe_bloom_filter
from funnelmart.scratch import temporary_copy, written

PREFIX_CHARS = 128


def normalise_text(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def content_hash() -> Column:
    """SHA-256 of the normalised text in UTF-8, as lower-case hex."""
    return sha2(normalise_text(text_or_empty()), 256)


def exact_duplicates(
    docs: DataFrame,
    extra: Mapping[str, Column] | None = None,
    sieve_words: int = NUM_WORDS,
) -> DataFrame:
    """For each row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``extra`` columns.

    Of equal texts, exactly one row is kept: that with the largest id, where null is smallest.
    Among rows that tie on the id, such as repeated ones, it is any one of them.
    """
    extra = extra or {}
    payload = struct(
        document_id(), *(column.alias(name) for name, column in extra.items())
    )
    refined = _flag_duplicate_candidates(docs, payload, sieve_words)
    hashed = written(
        refined.select(
            "payload",
            struct("payload.doc_id", monotonically_increasing_id().alias("row")).alias(
                "rank"
            ),
            when(col("passes"), content_hash()).alias("content"),
        ),
        "content-hashes",
    )
    contenders = hashed.filter(col("content").isNotNull())
    groups = contenders.groupBy("content").agg(
        F.max("rank").alias("winner"), count("*").alias("group_size")
    )
    grouped = lookup(contenders, groups, ["content"], "inner", BROADCAST_BYTES)
    alone = hashed.filter(col("content").isNull()).withColumns(
        {"winner": col("rank"), "group_size": lit(1).cast("long")}
    )
    return grouped.unionByName(alone).select(
        "rank.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("rank") == col("winner")).alias("kept"),
        *(col("payload")[name].alias(name) for name in extra),
    )


def drop_exact_duplicates(docs: DataFrame, sieve_words: int = NUM_WORDS) -> DataFrame:
    """The rows that :func:`exact_duplicates` keeps, with all their columns.

    Each input partition sends on at most one row per group, so a huge group is no hot key.
    """
    refined = _flag_duplicate_candidates(docs, struct("*"), sieve_words)
    contenders = with_pushdown_barrier(
        refined.filter("passes"), content=content_hash()
    ).drop("text")
    best_first = Window.partitionBy("content").orderBy(
        desc_nulls_last("payload.doc_id")
    )
    winners = contenders.withColumn("place", row_number().over(best_first)).filter(
        "place = 1"
    )
    alone = refined.filter(~col("passes"))
    return alone.select("payload").union(winners.select("payload")).select("payload.*")


def _flag_duplicate_candidates(
    docs: DataFrame, payload: Column, sieve_words: int
) -> DataFrame:
    """Each row's ``payload`` and ``text``, and whether it ``passes`` both cheap comparisons."""
    length = octet_length(text_or_empty())
    prefix = xxhash64(
        length, normalise_text(substring(text_or_empty(), 1, PREFIX_CHARS))
    )
    with temporary_copy(
        docs.select(length.alias("length"), prefix.alias("prefix"))
    ) as outlines:
        same_length = lookup(
            outlines,
            _duplicate_values(outlines, "length"),
            ["length"],
            "left_semi",
            BROADCAST_BYTES,
        )
        same_prefix = _duplicate_values(same_length, "prefix")
        sieve = written(
            build_bloom_filter(same_prefix, col("prefix"), sieve_words), "prefix-sieve"
        )
    return probe_bloom_filter(
        docs.select(payload.alias("payload"), "text"), prefix, sieve, sieve_words
    )


def _duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    return rows.groupBy(column).count().filter(col("count") > 1).select(column)
