"""Partition sizing based on row counts, to keep per-task memory bounded."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

ROWS_PER_TASK = 500_000
_BUCKETS = 4096


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count that uses all cores and averages at most ``ROWS_PER_TASK`` rows."""
    return max(spark.sparkContext.defaultParallelism, ceil(rows / ROWS_PER_TASK))


def reduce_by_key(
    rows: DataFrame, keys: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reduce_fn``, which must process each key independently, in tasks of bounded size.

    Intended for aggregations that barely shrink their input. By default, Spark would hold a whole
    input split in memory for map-side partial aggregation. That only pays off for hot keys, so all
    other keys are repartitioned first. One job detects hot keys by counting rows in a fixed number
    of hash buckets.
    """
    bucket = pmod(xxhash64(*keys), lit(_BUCKETS))
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    total_rows = sum(bucket_counts.values())
    num_partitions = estimate_num_partitions(rows.sparkSession, total_rows)
    hot_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count > total_rows / _BUCKETS + ROWS_PER_TASK / 10
    ]
    if not hot_buckets:
        return reduce_fn(rows.repartition(num_partitions, *keys))
    non_skewed_df = reduce_fn(
        rows.filter(~bucket.isin(hot_buckets)).repartition(num_partitions, *keys)
    )
    return non_skewed_df.unionByName(reduce_fn(rows.filter(bucket.isin(hot_buckets))))
