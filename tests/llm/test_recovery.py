"""Tests for executor failure recovery: lost output can be recomputed and partial output is harmless."""

import os
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from funnelmart.llm import queries
from funnelmart.llm.lexicon import Lexicon, Matcher
from funnelmart.llm.segments import SegmentPartitioner
from funnelmart.llm.shingles import Similarity
from funnelmart.llm.task_files import created, open_input_file
from tests.support.faults import LARGE_DATA_CONF, SimulatedCrash, configured


def test_file_write_is_atomic_across_failed_and_concurrent_attempts(tmp_path):
    with pytest.raises(SimulatedCrash), created(
        str(tmp_path), "part"
    ) as failed_attempt:
        failed_attempt.write(b"wh")
        raise SimulatedCrash
    assert not (tmp_path / "part").exists()

    with created(str(tmp_path), "part") as first_attempt, created(
        str(tmp_path), "part"
    ) as second_attempt:
        first_attempt.write(b"whole")
        second_attempt.write(b"whole")
    with open_input_file(str(tmp_path), "part") as stream:
        assert stream.read() == b"whole"


@pytest.mark.parametrize(
    "query", [queries.sharding, queries.exact_dedup, queries.packing]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir, query):
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = jvm_context.env().mapOutputTracker()
    block_manager = jvm_context.env().blockManager()
    with configured(spark, LARGE_DATA_CONF):
        result_df = query(spark, sample_dir)
        first_shuffle_id = jvm_context.newShuffleId() + 1
        expected = sorted(result_df.collect())
        shuffle_ids = range(first_shuffle_id, jvm_context.newShuffleId())
        for shuffle_id in shuffle_ids:
            tracker.unregisterMapOutput(shuffle_id, 0, block_manager.blockManagerId())

        assert shuffle_ids and sorted(result_df.collect()) == expected


def test_pickled_task_code_runs_without_library_installed(tmp_path):
    task_objects = (
        Similarity(),
        SegmentPartitioner(9, 3, 1, b""),
        Matcher(Lexicon(frozenset())),
    )
    pickled = cloudpickle.dumps(task_objects)
    program = "import pickle, sys; pickle.load(sys.stdin.buffer)[0].shingles(b'a b')"
    program += "; assert 'funnelmart' not in sys.modules"
    environment = os.environ | {"PYTHONPATH": ""}
    subprocess.run(
        [sys.executable, "-c", program],
        input=pickled,
        cwd=tmp_path,
        env=environment,
        check=True,
    )
