"""Maintain the latest record per event ID as events are redelivered and restated."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc_nulls_last, xxhash64

from funnelmart.functions.dates import month_start
from funnelmart.functions.events import load_date
from funnelmart.operators.joins import null_safe_join
from funnelmart.operators.ranking import top_k
from funnelmart.operators.sieve import (
    prefilter_by_keys,
    build_bloom_filter,
    probe_bloom_filter,
)
from funnelmart.operators.spreading import reduce_by_key
from funnelmart.operators.unions import union_all
from funnelmart.scratch import Workspace, temporary_copy, workspace
from funnelmart.sinks import keyed
from funnelmart.sinks.table import Layout, Table
from funnelmart.sinks.warehouse import CLEAN, Warehouse

# Rank by latest load time. The other columns break ties, so the result is independent of load order.
PRECEDENCE = (
    "loaded_at",
    "revenue_influenced",
    "event_date",
    "event_type",
    "campaign_id",
    "client_id",
    "account_id",
)

# Each ID stays in the partition for the month it was first stored. New events therefore touch
# only the latest partition, whereas hash bucketing would rewrite every bucket on each load.
PARTITION_COLUMN = "first_stored_month"

_MAX_OPEN_FILES = 48
_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def latest_events_table(warehouse: Warehouse) -> Table:
    """Return the table of latest event versions. Most rows are written without a shuffle."""
    return warehouse.table(
        CLEAN,
        "latest_events",
        Layout(partition_by=(PARTITION_COLUMN,), rebalance=False),
    )


def latest_versions(arrivals: DataFrame) -> DataFrame:
    """Return the latest record for each event ID, ranked by ``PRECEDENCE``."""
    order = [desc_nulls_last(name) for name in PRECEDENCE]
    return top_k(arrivals, ["event_id"], order, 1, "_version", ties=False).drop(
        "_version"
    )


def upsert_latest_events(arrivals: DataFrame, table: Table) -> None:
    """Upsert a batch of staged arrivals. An older version never replaces a newer one."""
    with workspace(table.spark, "latest") as scratch, _concurrent_writers(table.spark):
        if table.exists():
            with temporary_copy(arrivals) as incoming_df:
                _upsert_into_existing(incoming_df, table, scratch)
            return
        bloom_filter = _build_conflict_filter(
            _count_id_hashes(arrivals).filter(col("count") > 1), scratch
        )
        incoming_df = _make_deduplicator(bloom_filter)(arrivals).withColumn(
            PARTITION_COLUMN, month_start(load_date())
        )
        keyed.accumulate(table, incoming_df, latest_versions)


def _upsert_into_existing(
    incoming_df: DataFrame, table: Table, scratch: Workspace
) -> None:
    """Upsert a batch into an existing table. The batch must be cheap to re-read."""
    conflicts_df = scratch.written(_find_conflicting_ids(incoming_df, table.read()))
    bloom_filter = _build_conflict_filter(conflicts_df, scratch)
    unique_df, latest_df = _split_unique_and_latest(incoming_df, bloom_filter)
    # Look up partitions only for deduplicated rows, so the join skips unique rows and hot-key duplicates.
    with_partition_df = scratch.written(
        latest_df.join(
            conflicts_df.select("event_id", PARTITION_COLUMN), "event_id", "left"
        )
    )
    batch_df = unique_df.unionByName(with_partition_df, allowMissingColumns=True)
    batch_df = batch_df.withColumn(
        PARTITION_COLUMN, coalesce(PARTITION_COLUMN, month_start(load_date()))
    )
    keyed.accumulate(
        table, batch_df, _make_deduplicator(bloom_filter), copy_batch=False
    )


@contextmanager
def _concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily let tasks keep one file open per month partition instead of sorting their rows."""
    previous_value = spark.conf.get(_MAX_OPEN_FILES_SETTING)
    spark.conf.set(_MAX_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(_MAX_OPEN_FILES_SETTING, previous_value)


def _id_hash() -> Column:
    return xxhash64("event_id").alias("hash")


def _count_id_hashes(incoming_df: DataFrame) -> DataFrame:
    hashes_df = incoming_df.select(_id_hash())
    return reduce_by_key(hashes_df, ["hash"], lambda df: df.groupBy("hash").count())


def _find_conflicting_ids(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return ID hashes that are duplicated in the batch or already exist in the table.

    Stored matches include their event ID and partition. Hash collisions only cause extra ranking
    work, since each ID is still ranked separately.
    """
    candidates_df = prefilter_by_keys(
        stored_df.select("event_id", PARTITION_COLUMN), incoming_df, ["event_id"]
    )
    joined_df = null_safe_join(
        _count_id_hashes(incoming_df),
        candidates_df.select("*", _id_hash()),
        ["hash"],
        "left",
    )
    return joined_df.filter((col("count") > 1) | col("event_id").isNotNull())


def _build_conflict_filter(conflicts_df: DataFrame, scratch: Workspace) -> DataFrame:
    return scratch.written(build_bloom_filter(conflicts_df, col("hash")))


def _split_unique_and_latest(
    df: DataFrame, bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return rows not in the Bloom filter of conflicting IDs, and the latest versions of the rest."""
    flagged_df = probe_bloom_filter(df, _id_hash(), bloom_filter)
    latest_df = latest_versions(flagged_df.filter("passes"))
    return flagged_df.filter(~col("passes")).drop("passes"), latest_df.drop("passes")


def _make_deduplicator(bloom_filter: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that applies :func:`latest_versions` only to Bloom filter matches.

    The filter must contain every duplicated ID. All other rows are unique and skip the shuffle.
    """
    return lambda df: union_all(_split_unique_and_latest(df, bloom_filter))
