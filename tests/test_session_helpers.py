"""Tests for materializing intermediate results and running Spark jobs concurrently."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from funnelmart import scratch
from funnelmart.threads import run_concurrently


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.written(spark.range(3), "test").inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)


def test_temporary_copy_cleans_up_on_error_and_preserves_source(spark):
    source_df = scratch.written(spark.range(3), "test")
    with pytest.raises(KeyError), scratch.temporary_copy(source_df) as copy_df:
        copy_dir = Path(urlparse(copy_df.inputFiles()[0]).path).parent
        assert copy_dir.is_dir()
        raise KeyError
    assert not copy_dir.exists() and source_df.count() == 3


def test_concurrent_jobs_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "together")
    try:
        assert run_concurrently(spark, lambda n: spark.range(n).count(), [2, 3]) == {
            2: 2,
            3: 3,
        }
        job_groups = run_concurrently(
            spark, lambda _: sc.getLocalProperty("spark.jobGroup.id"), "ab"
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == {"a": "together", "b": "together"}


def test_failed_job_does_not_cancel_other_jobs(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: finished.append(1 / n), range(20))
    assert len(finished) == 19
