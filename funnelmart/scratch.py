"""Materialization of intermediate results that survive executor loss.

Results are stored in the shared directory set by ``spark.checkpoint.dir``. Copies used only within
a job go in a :func:`workspace` and are deleted with it. Files backing a DataFrame returned to the
caller must outlive the job, so their cleanup is left to the directory's retention policy.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from funnelmart import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="funnelmart-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/funnelmart/{label}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame so that all downstream reads see the same result."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def written(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame as Parquet and read it back.

    This has more fixed overhead than :func:`checkpointed`, but provides compression and column
    pruning, and the optimizer sees the actual size rather than an estimate that compounds across
    iterations.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, label))


@dataclass(frozen=True)
class Workspace:
    """A job-scoped scratch directory under the shared directory."""

    folder: str

    def written(self, rows: DataFrame) -> DataFrame:
        """Like :func:`written`, but the result is readable only while the workspace is open."""
        return _write_and_read(rows, f"{self.folder}/{uuid.uuid4().hex}")


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Yield a new workspace for intermediate results and delete it on exit, even on error."""
    file_system, workspace_path = files.hadoop_path(
        spark, new_scratch_path(spark, label)
    )
    try:
        yield Workspace(workspace_path.toString())
    finally:
        file_system.delete(workspace_path, True)


@contextmanager
def temporary_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`written`, but delete the copy on exit so streaming jobs do not leak files."""
    with workspace(rows.sparkSession, "batch") as scratch:
        yield scratch.written(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame and unpersist it on exit. Lost partitions are recomputed from lineage.

    Prefer a Parquet copy for shuffle output: caching retains every shuffle partition, however
    small.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
