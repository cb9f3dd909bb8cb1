"""Helpers for injecting faults into a job and inspecting a table's data files."""

import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from funnelmart.sinks import Table


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopped_while_overwriting(table: Table) -> Iterator[None]:
    """Simulate a crash mid-overwrite, after old files are deleted and before new ones are committed."""
    original_write = Table._write

    def crash_during_write(self: Table, df, whole_table: bool) -> None:
        if self.folder != table.folder:
            return original_write(self, df, whole_table)
        existing_files = list_data_files(self)
        original_write(self, df, whole_table)
        for written_dir in {
            path.parent for path in list_data_files(self) - existing_files
        }:
            shutil.rmtree(written_dir)
        raise SimulatedCrash

    with patch.object(Table, "_write", crash_during_write), pytest.raises(
        SimulatedCrash
    ):
        yield


@contextmanager
def stopped_before_noting(table: Table) -> Iterator[None]:
    """Simulate a crash after rows are written and before the table state is saved."""
    original_save_state = Table._save_state

    def crash_before_save(self: Table, state) -> None:
        if self.folder == table.folder:
            raise SimulatedCrash
        original_save_state(self, state)

    with patch.object(Table, "_save_state", crash_before_save), pytest.raises(
        SimulatedCrash
    ):
        yield


def list_data_files(table: Table, partition: str = "") -> set[Path]:
    """List a table's Parquet files. Each write produces new file names."""
    return set(Path(table.data_path, partition).rglob("*.parquet"))


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


# Disable automatic broadcast joins and AQE partition coalescing to reproduce cluster-scale plans.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
