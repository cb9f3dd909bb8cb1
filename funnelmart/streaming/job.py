"""Base class and helpers for streaming jobs: file source, checkpointing and micro-batch handling."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from funnelmart import files
from funnelmart.operators.sieve import prefilter_by_keys
from funnelmart.schemas import ARRIVING_EVENTS
from funnelmart.scratch import temporary_copy
from funnelmart.sinks.table import BATCH_ID, Layout, Table, get_latest_versions
from funnelmart.sinks.warehouse import Warehouse
from funnelmart.sources.parquet_files import (
    fail_on_missing_columns,
    with_sentinel_defaults,
)

BATCH_PARTITIONED_LAYOUT = Layout(partition_by=(BATCH_ID,), rebalance=False)


class CheckpointMismatchError(RuntimeError):
    """A job's checkpoint or one of its tables is missing, so continuing would give wrong totals."""


def append_batch(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Write rows to the batch's own partition. A replay overwrites it, so the write is idempotent."""
    table.overwrite_partitions(rows.withColumn(BATCH_ID, lit(batch_id).cast("long")))


def make_versioned_layout(*key_columns: str) -> Layout:
    """Build the layout for a keyed table where each batch appends only its changed rows."""
    return Layout(partition_by=(BATCH_ID,), rebalance=False, version_key=key_columns)


def read_rows_before_batch(
    table: Table, batch_id: int, keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Read the latest version, prior to ``batch_id``, of each row that matches ``keys_df``.

    Other rows are scanned but not shuffled. A replayed batch ignores its own earlier output.
    """
    prior_versions = prefilter_by_keys(
        table.read().filter(col(BATCH_ID) < batch_id), keys_df, join_keys
    )
    return get_latest_versions(prior_versions, table.layout.version_key).join(
        keys_df, list(join_keys), "left_semi"
    )


def merge_batch(
    table: Table,
    batch: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Upsert a batch by appending new row versions. ``combine`` reduces rows to one per key."""
    if batch_id == 0:
        append_batch(table, combine(batch), batch_id)
        return
    with temporary_copy(combine(batch)) as incoming:
        existing = read_rows_before_batch(
            table, batch_id, incoming, table.layout.version_key
        )
        append_batch(table, combine(incoming.unionByName(existing)), batch_id)


class StreamJob(ABC):
    """Base class for jobs that incrementally process Parquet files into warehouse tables.

    After a restart, Spark can replay the last batch with the same ID and rows. ``process`` must be
    idempotent, leaving the tables in the same state as a single uninterrupted call.

    Attributes:
        name: The name of the job and its checkpoint.
        schema: The declared schema of the input files.
        static_inputs: The staged models that the constructor takes after the warehouse. Restart
            the job when their sources have been reloaded.
    """

    name: ClassVar[str]
    schema: ClassVar[StructType] = ARRIVING_EVENTS
    static_inputs: ClassVar[tuple[str, ...]] = ()

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @property
    def tables(self) -> list[Table]:
        """The tables that the job writes."""
        return [value for value in vars(self).values() if isinstance(value, Table)]

    @abstractmethod
    def prepare(self, raw: DataFrame) -> DataFrame:
        """Filter and project the input. Only operations applied here are pushed down to the scan."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(
        self, path: str, *, every: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start streaming the files under ``path``, resuming from the job's checkpoint.

        If ``every`` is a trigger interval such as ``"5 minutes"``, the query keeps polling.
        Otherwise it stops after processing the available files. A file with a missing column fails
        its batch.
        """
        spark = self.warehouse.spark
        checkpoint_dir = self.warehouse.progress_folder(self.name)
        if not files.exists(spark, checkpoint_dir) and any(
            table.exists() for table in self.tables
        ):
            raise CheckpointMismatchError(
                f"The tables of {self.name} exist, but {checkpoint_dir} is gone."
            )
        reader = spark.readStream.schema(with_sentinel_defaults(self.schema))
        # By default Spark ignores files a week older than the newest, which could skip restored files.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(fail_on_missing_columns(reader.parquet(self._watched(path))))
            .writeStream.foreachBatch(self._take_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, path: str, *, files_per_batch: int | None = None) -> DataFrame:
        """Process all files that have arrived since the last run, and return the result."""
        self.start(path, files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def compact(self) -> None:
        """Merge the per-batch partitions and drop superseded row versions.

        The job must not be running. Compaction rewrites the tables, so run it only once the number
        of partitions slows down reads. The latest batch keeps its own partition, since Spark may
        still replay it.
        """
        for table in self.tables:
            if BATCH_ID in table.layout.partition_by and table.exists():
                df = table.read()
                is_latest_batch = col(BATCH_ID) == lit(
                    df.agg(F.max(BATCH_ID)).first()[0]
                )
                prior_batches = df.filter(~is_latest_batch)
                version_key = table.layout.version_key
                compacted = (
                    get_latest_versions(prior_batches, version_key)
                    if version_key
                    else prior_batches
                )
                compacted = compacted.withColumn(BATCH_ID, lit(0))
                table.rewrite(df.filter(is_latest_batch).unionByName(compacted))

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and not all(table.exists() for table in self.tables):
            raise CheckpointMismatchError(
                f"A table that holds earlier batches of {self.name} is gone."
            )
        self.process(batch, batch_id)

    def _watched(self, path: str) -> str:
        """Convert a single-file path to a glob, since the file source needs a directory or glob."""
        file_system, location = files.hadoop_path(self.warehouse.spark, path)
        if not file_system.isFile(location):
            return path
        return f"{location.getParent().toString()}/{{{location.getName()}}}"
