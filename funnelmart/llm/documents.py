"""Document keys and helpers for joining results computed on narrow rows back to full documents."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

# Keys are fixed-width, so this many take about 20 MB.
BROADCAST_KEYS = 250_000
# Maximum measured size of a broadcast lookup table. Above this, hot keys are salted instead.
BROADCAST_BYTES = 16 * 1024 * 1024
TEXT_BYTES_PER_TASK = 256 * 1024 * 1024
ARROW_BATCH_BYTES = 2 * 1024 * 1024
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def document_id() -> Column:
    """Return ``doc_id`` cast to long, regardless of its input integer type."""
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Build a composite key from the id and text hash.

    It distinguishes documents with the same or a null id. Only duplicate rows share a key.
    """
    return struct(document_id(), xxhash64(text_or_empty()).alias("text_hash"))


def num_tokenization_tasks(spark: SparkSession, text_bytes: int | None) -> int:
    """Return a low task count that still uses all cores, as each task fills its own word cache."""
    return max(
        spark.sparkContext.defaultParallelism, (text_bytes or 0) // TEXT_BYTES_PER_TASK
    )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to ``ARROW_BATCH_BYTES`` for jobs run in this block.

    Each task holds several copies of a batch, all outside the Spark-managed heap.
    """
    previous_value = spark.conf.get(_ARROW_BATCH_SETTING)
    spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_SETTING, previous_value)


def join_by_key(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join documents, as the struct ``row``, to materialized fixed-width rows on ``key``.

    ``lookup_df`` is counted first and broadcast if small, which avoids shuffling the text.
    """
    if lookup_df.count() <= BROADCAST_KEYS:
        lookup_df = broadcast(lookup_df)
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return keyed_docs.join(lookup_df, "key", how)


def drop_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose ``key`` appears in ``keys``, preserving all columns."""
    return join_by_key(docs, keys.select("key"), "left_anti").select("row.*")
