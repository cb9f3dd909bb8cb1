"""A Parquet table whose writes can be interrupted at any point and restarted.

Directory layout::

    stored_rows=all/   plain Parquet that any engine can read
    state.json         the schema, the last committed micro-batch, and any pending change
    changes/           staged rows for the pending change

Recomputable rows are written once: Spark stages them and swaps whole directories, which is why the
data directory is named like a partition. Rows derived from the table itself have no other source,
so a failure during that swap would lose them. They are first staged in ``changes/`` and recorded
in ``state.json``, so that the next run can complete the change. Only Spark deletes table data.
Each table must have one writer at a time.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from funnelmart import files
from funnelmart.operators.filters import build_isin_filter
from funnelmart.operators.joins import null_safe_join
from funnelmart.operators.ranking import top_k

BATCH_ID = "batch_id"
_DATA_COLUMN, _DATA_VALUE = "stored_rows", "all"


class TableUnavailable(RuntimeError):
    """Raised when a table has not been written yet or has a pending change."""


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and clustering, used for partition pruning and data skipping.

    Attributes:
        partition_by: The partition columns.
        cluster_by: The sort columns within each partition.
        rebalance: Whether to shuffle by the partition columns, to avoid every task writing a file
            to every partition. Disable it if the input is already grouped by partition.
        version_key: For a table partitioned by batch, the columns that identify a row. Each batch
            stores only its changed rows, and readers get the latest version of each key.
    """

    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    rebalance: bool = True
    version_key: tuple[str, ...] = ()

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition so each task writes few partitions and large ones are split across tasks."""
        if self.cluster_by:
            sort_columns = [*self.partition_by, *self.cluster_by]
            return df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        if self.partition_by and self.rebalance:
            return df.hint("rebalance", *self.partition_by)
        return df


@dataclass(frozen=True)
class _TableState:
    schema: dict
    partition_by: list[str]
    version_key: list[str]
    last_batch: int | None = None
    change: bool = False
    change_is_whole_table: bool = False


@dataclass(frozen=True)
class Table:
    """A Parquet table. Its writer may call any method; other readers use :meth:`snapshot`."""

    spark: SparkSession
    folder: str
    name: str
    layout: Layout = Layout()

    @property
    def data_path(self) -> str:
        """The directory containing the Parquet files."""
        return f"{self.folder}/{_DATA_COLUMN}={_DATA_VALUE}"

    def exists(self) -> bool:
        """Return whether the initial write has completed. An existing table may be empty."""
        return self._load_state() is not None

    def as_stored(self) -> "Table":
        """Return this table with the partitioning and version key it was written with."""
        state = self._load_state()
        if state is None:
            return self
        layout = Layout(tuple(state.partition_by), version_key=tuple(state.version_key))
        return replace(self, layout=layout)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch, or a later one, has been committed."""
        state = self._recover()
        return (
            state is not None
            and state.last_batch is not None
            and state.last_batch >= batch_id
        )

    def snapshot(self) -> DataFrame:
        """Return the current rows without modifying the table."""
        state = self._load_state()
        df = self._scan(state)
        return get_latest_versions(df, state.version_key) if state.version_key else df

    def read(self) -> DataFrame:
        """Complete any change left by an interrupted run, then return all rows and versions."""
        return self._scan(self._recover())

    def publish(self) -> DataFrame:
        """Register the current snapshot as a temp view under the table's name and return it.

        The view's file listing is fixed at creation, so publish again after each write.
        """
        df = self.snapshot()
        df.createOrReplaceTempView(self.name)
        return df

    def partitions_of(self, df: DataFrame) -> Column:
        """Build a literal predicate matching the partitions in ``df``, for partition pruning."""
        if not self.layout.partition_by:
            return lit(True)
        return build_isin_filter(df, self.layout.partition_by[0])

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the data and schema. If computing ``df`` fails, existing data is preserved.

        To recover from an interrupted write, write the same rows again.
        """
        state = self._recover()
        if batch_id is not None or state != self._state_of(df):
            self.rewrite(df, batch_id)
            return
        old_files = self._file_names()
        self._write(df, whole_table=False)
        # Dynamic partition overwrite leaves behind partitions that received no new rows.
        if stale_files := old_files & self._file_names():
            self.rewrite(
                self.read().filter(~col("_metadata.file_name").isin(stale_files))
            )

    def rewrite(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Like :meth:`replace`, but safe when ``df`` is derived from this table."""
        self._change(df, batch_id, whole_table=True)

    def append(self, df: DataFrame) -> None:
        """Append to an existing table. Not atomic: an interruption can leave a partial write."""
        self._require_same_shape(df, self._recover())
        writer = self.layout.arrange(df).write.partitionBy(*self.layout.partition_by)
        writer.mode("append").parquet(self.data_path)

    def rewrite_partitions(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the partitions present in ``df``, which may be derived from this table."""
        self._change(df, batch_id, whole_table=not self.layout.partition_by)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` with a single write.

        ``df`` must not be derived from those partitions, because recovering from an interrupted
        write requires writing the same rows again.
        """
        if not self.layout.partition_by:
            raise ValueError(f"Table {self.name} has no partitions.")
        state = self._recover()
        if state is None:
            self.replace(df)
        else:
            self._require_same_shape(df, state)
            self._write(df, whole_table=False)

    def _change(self, df: DataFrame, batch_id: int | None, whole_table: bool) -> None:
        state = self._recover()
        if state is None:
            self._write(df, whole_table=True)
            self._save_state(self._state_of(df, batch_id))
            return
        if not whole_table:
            self._require_same_shape(df, state)

        df.write.mode("overwrite").parquet(self._change_path)
        new_state = self._state_of(
            df, state.last_batch if batch_id is None else batch_id
        )
        state = replace(new_state, change=True, change_is_whole_table=whole_table)
        self._save_state(state)
        self._complete(state)
        file_system, staging_path = files.hadoop_path(self.spark, self._change_path)
        file_system.delete(staging_path, True)

    def _file_names(self) -> set[str]:
        paths = (
            self.read().inputFiles() if files.exists(self.spark, self.data_path) else []
        )
        return {path.rpartition("/")[2] for path in paths}

    def _state_of(self, df: DataFrame, last_batch: int | None = None) -> _TableState:
        schema = df.schema.toNullable().jsonValue()
        layout = self.layout
        return _TableState(
            schema, list(layout.partition_by), list(layout.version_key), last_batch
        )

    def _recover(self) -> _TableState | None:
        state = self._load_state()
        return self._complete(state) if state and state.change else state

    def _complete(self, state: _TableState) -> _TableState:
        reader = self.spark.read.schema(StructType.fromJson(state.schema))
        self._write(reader.parquet(self._change_path), state.change_is_whole_table)
        state = replace(state, change=False, change_is_whole_table=False)
        self._save_state(state)
        return state

    def _write(self, df: DataFrame, whole_table: bool) -> None:
        df = self.layout.arrange(df)
        path = self.data_path
        partition_columns = self.layout.partition_by
        if not whole_table and not partition_columns:
            df = df.withColumn(_DATA_COLUMN, lit(_DATA_VALUE))
            path = self.folder
            partition_columns = (_DATA_COLUMN,)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "static" if whole_table else "dynamic")
            .partitionBy(*partition_columns)
            .parquet(path)
        )

    def _scan(self, state: _TableState | None) -> DataFrame:
        if state is None:
            raise TableUnavailable(
                f"Table {self.name} has not been written to {self.folder}."
            )
        if state.change:
            raise TableUnavailable(
                f"Table {self.name} is being changed, or its job was stopped."
            )
        schema = StructType.fromJson(state.schema)
        return (
            self.spark.read.schema(schema).parquet(self.data_path).select(*schema.names)
        )

    def _require_same_shape(self, df: DataFrame, state: _TableState) -> None:
        if not has_same_columns(df.schema, StructType.fromJson(state.schema)):
            raise ValueError(f"Replace {self.name} in full to change its columns.")
        if list(self.layout.partition_by) != state.partition_by:
            raise ValueError(f"Replace {self.name} in full to change its partitioning.")

    @property
    def _change_path(self) -> str:
        return f"{self.folder}/changes/pending"

    def _load_state(self) -> _TableState | None:
        state_json = files.read_line(self.spark, f"{self.folder}/state.json")
        return None if state_json is None else _TableState(**json.loads(state_json))

    def _save_state(self, state: _TableState) -> None:
        files.write_line(
            self.spark, f"{self.folder}/state.json", json.dumps(asdict(state))
        )


def get_latest_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest batch ID for each key.

    Batch 0 holds most rows, especially after compaction, so it is anti-joined rather than ranked.
    """
    base_df = df.filter(col(BATCH_ID) == 0)
    changes_df = df.filter(col(BATCH_ID) > 0)
    latest_df = top_k(changes_df, keys, [desc(BATCH_ID)], 1, "_age", ties=False).drop(
        "_age"
    )
    return (
        null_safe_join(base_df, changes_df.select(*keys), keys, "left_anti")
        .unionByName(latest_df)
        .drop(BATCH_ID)
    )


def has_same_columns(left: StructType, right: StructType) -> bool:
    """Return whether two schemas have the same column names and types, ignoring order."""
    return _column_types(left) == _column_types(right)


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
