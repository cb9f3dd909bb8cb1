"""Scaling tests for strict CSV loading. All files, including malformed lines, are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from funnelmart.sources.csv_folders import load_csv_folders
from tests.support.compare import assert_rows_equal
from tests.support.costs import measured
from tests.support.faults import LARGE_DATA_CONF, configured

HEADER = b"account_id,account_name,industry,employee_count,client_id\n"
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "400"}


def load(input_dir, warehouse, **files: bytes):
    input_dir.mkdir()
    for name, content in files.items():
        (input_dir / f"{name}.csv").write_bytes(content)
    return load_csv_folders({"accounts": str(input_dir)}, warehouse)["raw_accounts"]


def test_lines_are_copied_counted_and_parsed_once_without_a_shuffle(
    spark, tmp_path, warehouse
):
    records = b"".join(b'a%d,"One, Two",Media,5,c1\n' % n for n in range(20_000))
    low_broadcast_threshold_conf = {"spark.sql.autoBroadcastJoinThreshold": "16k"}
    with configured(spark, low_broadcast_threshold_conf), measured(spark) as metrics:
        loaded_df = load(tmp_path / "in", warehouse, accounts=HEADER + records)
    assert loaded_df.count() == 20_000
    assert 20_000 < metrics.input_rows < 3.1 * 20_000
    assert metrics.shuffled_rows < 100


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF | SMALL_SPLITS_CONF])
def test_preserves_nulls_and_duplicates_and_accepts_empty_files(
    spark, tmp_path, warehouse, settings
):
    records = b',,,,\n\na1,"O\n\n""ne",,5,c1\r\n' * 30
    with configured(spark, settings):
        loaded_df = load(
            tmp_path / "in", warehouse, full=HEADER + records, bare=HEADER, empty=b""
        )
        assert_rows_equal(
            loaded_df, [(None,) * 5, ("a1", 'O\n\n"ne', None, 5, "c1")] * 30
        )
        assert_rows_equal(load(tmp_path / "next", warehouse, empty=b""), [])


@pytest.mark.parametrize(
    "line, reason",
    [(b'a2,"Two,,5,c1', "bad_shape"), (b'a2,"T\xff",,5,c1', "bad_encoding")],
)
def test_error_reports_file_line_number_in_later_split(
    spark, tmp_path, warehouse, line, reason
):
    content = HEADER + b"a1,One,Media,5,c1\n" * 60 + line
    expect_error = pytest.raises(
        (PySparkException, Py4JJavaError), match=f"{reason} in line 62 of"
    )
    with configured(spark, SMALL_SPLITS_CONF), expect_error:
        load(tmp_path / "in", warehouse, accounts=content)
