"""Join a fact table to several large dimensions, shuffling the facts only once.

Chained shuffle joins would reshuffle increasingly wide fact rows for each dimension. Instead, the
facts are repartitioned once into task-sized buckets, identified by ``_cell``. Each bucket receives
only the dimension rows that its facts reference.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from funnelmart.operators.joins import (
    BROADCAST_THRESHOLD_BYTES,
    null_safe_join,
    can_broadcast,
)
from funnelmart.operators.spreading import estimate_num_partitions
from funnelmart.scratch import checkpointed


def join_dimensions(
    facts: DataFrame,
    dimensions: Sequence[tuple[DataFrame, Sequence[str]]],
    group_exprs: Sequence[Column],
) -> DataFrame:
    """Left-join each dimension on its keys, range-partitioning the output by ``group_exprs``.

    The expressions must have low enough cardinality to broadcast, e.g. months or hash buckets. The
    better they co-locate facts with the same join key, the less each dimension row is replicated.
    Oversized groups are salted across several buckets, even if their rows are duplicates.
    """
    group_cols = {f"_group_{i}": expr for i, expr in enumerate(group_exprs)}
    keyed_df = facts.withColumns(group_cols)
    allocation_df, num_buckets = _allocate_buckets(keyed_df, list(group_cols))
    assigned_df = null_safe_join(keyed_df, broadcast(allocation_df), list(group_cols))
    salt = pmod(xxhash64(spark_partition_id(), *facts.columns), "_cells")
    df = assigned_df.select(
        *facts.columns, (col("_first") + salt).cast("int").alias("_cell")
    )
    df = df.repartitionById(num_buckets, "_cell")
    bucket_ids = explode(sequence("_first", col("_first") + col("_cells") - 1))
    for dim_df, join_keys in dimensions:
        if can_broadcast(dim_df, BROADCAST_THRESHOLD_BYTES):
            df = df.join(broadcast(dim_df), list(join_keys), "left")
            continue
        keys_df = assigned_df.select(*join_keys, bucket_ids.alias("_cell")).distinct()
        replicated_df = keys_df.join(dim_df, list(join_keys)).repartitionById(
            num_buckets, "_cell"
        )
        df = df.join(replicated_df.hint("shuffle_hash"), ["_cell", *join_keys], "left")
    return df.drop("_cell")


def _allocate_buckets(
    facts: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return each group's bucket range and the total number of buckets.

    A range starts at bucket ``_first`` and spans ``_cells`` buckets.
    """
    counts_df = checkpointed(facts.groupBy(*group_cols).count())
    total_rows = counts_df.agg(F.sum("count")).first()[0] or 1
    num_buckets = estimate_num_partitions(facts.sparkSession, total_rows)
    rows_per_bucket = ceil(total_rows / num_buckets)
    row_offset = F.sum("count").over(Window.orderBy(*group_cols)) - col("count")
    allocation_df = counts_df.select(
        *group_cols,
        floor(row_offset / rows_per_bucket).cast("int").alias("_first"),
        F.ceil(col("count") / rows_per_bucket).cast("int").alias("_cells"),
    )
    return checkpointed(allocation_df), num_buckets
