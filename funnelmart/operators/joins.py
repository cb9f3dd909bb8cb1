"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from funnelmart.scratch import checkpointed

BROADCAST_THRESHOLD_BYTES = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Also use this to join a per-key aggregate back to its source rows. A plain join would reuse
    the aggregate's partitioning, and AQE can only split a skewed partition when both sides are
    shuffled for the join itself, as they are here.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def find_unmatched(
    agg_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the aggregated rows that have no matching key in ``parent_df``.

    Uses an outer join because Spark would push an anti-join below the aggregation and shuffle
    every row of a hot key. Outer joins are not pushed down.
    """
    parent_keys = parent_df.select(*keys).distinct().withColumn("_known", lit(True))
    return (
        agg_df.join(parent_keys, list(keys), "left")
        .filter(col("_known").isNull())
        .drop("_known")
    )


def lookup(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join a dimension to a fact table that cannot be pre-aggregated.

    Runs one job to estimate the dimension's size. If it fits in ``broadcast_bytes`` and broadcasts
    are enabled, a broadcast join avoids shuffling the fact table. Otherwise hot keys are salted.
    """
    if can_broadcast(dim_df, broadcast_bytes):
        return fact_df.join(broadcast(dim_df), list(keys), how)
    return salted_join(fact_df, dim_df, keys, how)


def salted_join(
    fact_df: DataFrame, dim_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join, salting each hot fact key into buckets smaller than a partition.

    Only dimension rows with hot keys are replicated. The salt is a hash of the row and its input
    partition, so it spreads exact duplicates too and is deterministic across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the repeated dimension rows.")
    hot_keys = broadcast(_find_hot_keys(fact_df, keys))
    num_salts = coalesce("_slices", lit(1))
    salt = pmod(xxhash64(spark_partition_id(), *fact_df.columns), num_salts)
    salted_df = (
        fact_df.join(hot_keys, list(keys), "left")
        .withColumn("_salt", salt)
        .drop("_slices")
    )
    replicated_df = (
        dim_df.join(hot_keys, list(keys), "left")
        .withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        .drop("_slices")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(fact_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that fill at least half a partition (at most twice the partition count)."""
    num_partitions = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = fact_df.groupBy(*keys).agg(count("*").alias("_rows"))
    row_fraction = col("_rows") / key_counts.agg(F.sum("_rows")).scalar()
    salt_counts = key_counts.select(
        *keys, floor(row_fraction * num_partitions * 4).alias("_slices")
    )
    return checkpointed(salt_counts.filter(col("_slices") > 1))


def can_broadcast(dim_df: DataFrame, max_bytes: int) -> bool:
    """Return whether broadcasts are enabled and the estimated size is at most ``max_bytes``."""
    if dim_df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    field_bytes = (
        coalesce(octet_length(col(name).cast("string")), lit(0)) + _BYTES_PER_FIELD
        for name in dim_df.columns
    )
    return (dim_df.agg(F.sum(reduce(add, field_bytes))).first()[0] or 0) <= max_bytes
