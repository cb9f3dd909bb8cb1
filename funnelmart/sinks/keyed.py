"""Upserts, merges and incremental aggregations that read and rewrite only affected partitions.

A key must always map to the same partition, as it does when it includes the partition column.
Key comparisons are null-safe.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from funnelmart.functions.casts import conform_to_schema
from funnelmart.operators.joins import null_safe_join
from funnelmart.scratch import checkpointed, temporary_copy
from funnelmart.sinks.table import Table, has_same_columns

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
DELETED = "deleted"


class DuplicateKeyError(ValueError):
    """Raised when a batch contains duplicate keys, making the merge ambiguous."""


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align to ``schema``: add missing columns as nulls, drop extra columns and cast the rest."""
    missing_columns = {
        f.name: lit(None).cast(f.dataType) for f in schema if f.name not in df.columns
    }
    return conform_to_schema(df.withColumns(missing_columns), schema)


def upsert(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    deleted: Column | None = None,
) -> None:
    """Delete existing rows whose key is in the batch, then insert its non-``deleted`` rows.

    If the batch's columns or types differ from the table's, the whole table adopts its schema.
    """
    if not table.exists():
        table.replace(_exclude_deleted(batch_df, deleted))
        return
    with temporary_copy(batch_df) as staged_df:
        replace_keys(table, staged_df, keys, deleted)


def merge(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    deleted: Column | None = None,
) -> DataFrame:
    """Update or delete matched keys, insert the rest, and return the action taken for each row.

    The result adds ``old``, a struct of the previous values, and ``action``. Unchanged partitions
    are not rewritten.
    """
    value_columns = [name for name in batch_df.columns if name not in keys]
    with temporary_copy(batch_df) as staged_df:
        duplicate = staged_df.groupBy(*keys).count().filter(col("count") > 1).first()
        if duplicate:
            raise DuplicateKeyError(
                f"The batch for {table.name} repeats a key: {duplicate.asDict()}"
            )
        if not table.exists():
            table.replace(staged_df.filter(lit(False)))
        affected_df = align_to_schema(
            table.read().filter(table.partitions_of(staged_df)), staged_df.schema
        )
        previous_df = affected_df.select(*keys, struct(*value_columns).alias("old"))
        action = (
            when(lit(False) if deleted is None else deleted, DELETED)
            .when(col("old").isNull(), INSERTED)
            .when(col("old") == struct(*value_columns), UNCHANGED)
            .otherwise(UPDATED)
        )
        changes_df = checkpointed(
            null_safe_join(staged_df, previous_df, keys, "left").withColumn(
                "action", action
            )
        )
    modified_df = changes_df.filter(col("action") != UNCHANGED).select(
        *batch_df.columns
    )
    replace_keys(table, modified_df, keys, deleted)
    return changes_df


def accumulate(
    table: Table,
    batch_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch_id: int | None = None,
    *,
    copy_batch: bool = True,
) -> None:
    """Incrementally aggregate a batch with one row per key into the table.

    ``combine`` reduces existing and new rows to one row per key. Sums are not idempotent, so
    streams pass their ``batch_id`` and replayed batches are skipped. Disable ``copy_batch`` if the
    batch comes from materialized data and is already cheap to reread.
    """
    if batch_id is not None and table.has_batch(batch_id):
        return
    if not table.exists():
        table.replace(batch_df, batch_id)
    elif not table.layout.partition_by:
        table.rewrite(combine(batch_df.unionByName(table.read())), batch_id)
    else:
        with (
            temporary_copy(batch_df) if copy_batch else nullcontext(batch_df)
        ) as staged_df:
            affected_df = table.read().filter(table.partitions_of(staged_df))
            table.rewrite_partitions(
                combine(staged_df.unionByName(affected_df)), batch_id
            )


def sum_by_key(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a ``combine`` function for :func:`accumulate` that sums non-key columns by key."""

    def combine(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(*sums).select(*df.columns)

    return combine


def replace_keys(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    deleted: Column | None = None,
) -> None:
    """Upsert into an existing table. The batch is read three times, so it must be cheap to read."""

    def apply_batch(target_df: DataFrame) -> DataFrame:
        unmatched_df = null_safe_join(
            target_df, batch_df.select(*keys), keys, "left_anti"
        )
        return _exclude_deleted(batch_df, deleted).unionByName(unmatched_df)

    existing_df = table.read()
    partition_columns = table.layout.partition_by
    if not has_same_columns(existing_df.schema, batch_df.schema):
        table.rewrite(apply_batch(align_to_schema(existing_df, batch_df.schema)))
        return
    merged_df = apply_batch(existing_df.filter(table.partitions_of(batch_df)))
    # Dynamic partition overwrite cannot clear a partition that has no rows left.
    may_empty_partition = deleted is not None and partition_columns
    # Check the batch first: it usually rules out an empty partition, avoiding the join.
    remaining_dfs = (_exclude_deleted(batch_df, deleted), merged_df)
    if may_empty_partition and all(
        _has_missing_partition(df, batch_df, partition_columns) for df in remaining_dfs
    ):
        table.rewrite(apply_batch(existing_df))
    else:
        table.rewrite_partitions(merged_df)


def _has_missing_partition(
    df: DataFrame, batch_df: DataFrame, partition_columns: Sequence[str]
) -> bool:
    # Deduplicate first: repeated values compress so well that Spark would broadcast one per row.
    partitions_df = df.select(*partition_columns).distinct()
    return (
        not batch_df.select(*partition_columns)
        .distinct()
        .subtract(partitions_df)
        .isEmpty()
    )


def _exclude_deleted(batch_df: DataFrame, deleted: Column | None) -> DataFrame:
    return batch_df if deleted is None else batch_df.filter(~deleted)
