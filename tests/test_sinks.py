from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from funnelmart.sinks import Layout, keyed
from funnelmart.sinks.catalog import save_as_table
from funnelmart.sinks.table import TableUnavailable
from funnelmart.sinks.warehouse import MART
from tests.support.compare import assert_rows_equal
from tests.support.faults import (
    LARGE_DATA_CONF,
    configured,
    list_data_files,
    stopped_before_noting,
    stopped_while_overwriting,
)
from tests.support.rows import make_df

KEY = ("part", "id")
EXISTING_ROWS = [(1, "a", 10), (1, "b", 20), (2, "a", 30), (None, "a", 40)]


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "part int, id string, n bigint", list(values))


@pytest.fixture
def table(warehouse, rows):
    table = warehouse.table(MART, "counts", Layout(("part",)))
    table.replace(rows(*EXISTING_ROWS))
    return table


def test_replace_removes_old_partitions_even_in_dynamic_overwrite_mode(
    spark, table, rows
):
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.replace(rows((3, "c", 1)))
    assert_rows_equal(table.read(), [(3, "c", 1)])
    assert not list(Path(table.folder, "changes").iterdir())


@pytest.mark.parametrize(
    "layout", [Layout(), Layout(("part",))], ids=["flat", "partitioned"]
)
def test_replace_writes_once_and_preserves_rows_on_failure(warehouse, rows, layout):
    table = warehouse.table(MART, "replaced", layout)
    for values in (EXISTING_ROWS[:1], EXISTING_ROWS[1:]):
        table.replace(rows(*values))
    with pytest.raises(PySparkException, match="broken"):
        failing_column = raise_error("broken").cast("long")
        table.replace(
            rows(*EXISTING_ROWS).repartition(2).withColumn("n", failing_column)
        )
    assert_rows_equal(table.snapshot(), EXISTING_ROWS[1:])
    assert not Path(table.folder, "changes").exists()

    for values in ([], [], EXISTING_ROWS[3:]):
        table.replace(rows(*values))
        assert_rows_equal(table.snapshot(), values)
    with stopped_while_overwriting(table):
        table.replace(rows(*EXISTING_ROWS))
    table.replace(rows(*EXISTING_ROWS))
    assert_rows_equal(table.snapshot(), EXISTING_ROWS)


def test_deleting_last_key_removes_partition(table, rows):
    keyed.upsert(
        table, rows((2, "a", 0), (1, "b", 0), (1, "c", 5)), KEY, deleted=col("n") == 0
    )
    assert_rows_equal(table.read(), [EXISTING_ROWS[0], (1, "c", 5), EXISTING_ROWS[3]])


def test_empty_write_creates_table_with_schema(warehouse, rows):
    table = warehouse.table(MART, "empty", Layout(("part",)))
    assert not table.exists()
    with pytest.raises(TableUnavailable):
        table.read()
    table.replace(rows())
    assert (
        table.exists()
        and table.read().dtypes == rows().dtypes
        and table.read().isEmpty()
    )


def test_evaluation_error_preserves_existing_rows(table):
    with pytest.raises(PySparkException, match="broken"):
        table.replace(table.read().withColumn("n", raise_error("broken").cast("long")))
    assert_rows_equal(table.snapshot(), EXISTING_ROWS)


def test_tables_are_readable_as_plain_parquet_and_by_name(spark, warehouse, table):
    assert_rows_equal(
        spark.read.parquet(table.data_path).select(*KEY, "n"), EXISTING_ROWS
    )
    assert warehouse.attach() == ["mart_counts"]
    assert_rows_equal(spark.sql("SELECT * FROM mart_counts"), EXISTING_ROWS)


def test_overwrite_replaces_only_partitions_present_in_input(table, rows):
    files_before = list_data_files(table, "part=2")
    table.overwrite_partitions(rows((1, "c", 5)))
    table.overwrite_partitions(rows())
    assert_rows_equal(table.read(), [(1, "c", 5), *EXISTING_ROWS[2:]])
    assert list_data_files(table, "part=2") == files_before


def test_partition_overwrite_rejects_schema_change(table, rows):
    with pytest.raises(ValueError, match="columns"):
        table.overwrite_partitions(rows((1, "a", 1)).drop("n"))


def test_upsert_rejects_partitioning_change(warehouse, table, rows):
    for layout in (Layout(("id",)), Layout(("part", "id"))):
        with pytest.raises(ValueError, match="partition"):
            keyed.upsert(
                warehouse.table(MART, "counts", layout), rows((1, "a", 1)), KEY
            )
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_upsert_replaces_by_key_and_rewrites_only_affected_partitions(table, rows):
    files_before = list_data_files(table, "part=2")
    keyed.upsert(table, rows((1, "a", None), (3, "a", 2), (None, "a", 3)), KEY)
    assert_rows_equal(
        table.read(), [(1, "a", None), *EXISTING_ROWS[1:3], (3, "a", 2), (None, "a", 3)]
    )
    assert list_data_files(table, "part=2") == files_before


def test_upsert_supports_unpartitioned_tables(warehouse, rows):
    table = warehouse.table(MART, "flat")
    for batch_df in (rows(*EXISTING_ROWS), rows((1, "a", 11)), rows()):
        keyed.upsert(table, batch_df, KEY)
    assert_rows_equal(table.read(), [(1, "a", 11), *EXISTING_ROWS[1:]])


def test_upsert_evolves_schema_for_added_dropped_and_retyped_columns(spark, table):
    keyed.upsert(
        table, make_df(spark, "part int, id string, n double", [(1, "a", 0.5)]), KEY
    )
    assert_rows_equal(table.read().select("n"), [(0.5,), (20.0,), (30.0,), (40.0,)])

    keyed.upsert(
        table,
        make_df(spark, "part int, id string, note string", [(2, "a", "new")]),
        KEY,
    )
    assert_rows_equal(
        table.read(),
        [(1, "a", None), (1, "b", None), (2, "a", "new"), (None, "a", None)],
    )
    assert {tuple(pq.read_schema(path).names) for path in list_data_files(table)} == {
        ("id", "note")
    }


def test_merge_reports_actions_and_skips_unchanged_partitions(table, rows):
    batch_df = rows((1, "a", None), (1, "c", 7), (2, "a", 30))
    partition_files_before = list_data_files(table, "part=2")
    changes_df = keyed.merge(table, batch_df, KEY)
    assert_rows_equal(
        changes_df.select(*KEY, "old.n", "action"),
        [
            (1, "a", 10, "updated"),
            (1, "c", None, "inserted"),
            (2, "a", 30, "unchanged"),
        ],
    )
    assert_rows_equal(table.read(), [(1, "a", None), (1, "c", 7), *EXISTING_ROWS[1:]])
    assert list_data_files(table, "part=2") == partition_files_before

    files_after_merge = list_data_files(table)
    assert_rows_equal(
        keyed.merge(table, batch_df, KEY).select("action"), [("unchanged",)] * 3
    )
    assert list_data_files(table) == files_after_merge


def test_merge_rejects_duplicate_keys(table, rows):
    with pytest.raises(keyed.DuplicateKeyError):
        keyed.merge(table, rows((None, "a", 1), (None, "a", 1)), KEY)
    assert_rows_equal(table.read(), EXISTING_ROWS)


@pytest.mark.parametrize("stop", [stopped_before_noting, stopped_while_overwriting])
def test_retrying_interrupted_write_applies_batch_exactly_once(table, rows, stop):
    def add_batch():
        keyed.accumulate(
            table, rows((1, "a", 1), (3, "a", 1)), keyed.sum_by_key(KEY), batch_id=4
        )

    with stop(table):
        add_batch()
    add_batch()
    add_batch()
    assert_rows_equal(table.read(), [(1, "a", 11), *EXISTING_ROWS[1:], (3, "a", 1)])


def test_readers_never_see_partial_writes(table, rows):
    with stopped_while_overwriting(table):
        keyed.upsert(table, rows((1, "a", 11)), KEY)
    with pytest.raises(TableUnavailable):
        table.snapshot()
    assert_rows_equal(table.read(), [(1, "a", 11), *EXISTING_ROWS[1:]])


def test_interrupted_first_write_does_not_create_table(warehouse, rows):
    table = warehouse.table(MART, "new", Layout(("part",)))
    with stopped_before_noting(table):
        table.replace(rows(*EXISTING_ROWS))
    assert not table.exists()
    keyed.upsert(table, rows((9, "z", 1)), KEY)
    assert_rows_equal(table.read(), [(9, "z", 1)])


def test_table_survives_interrupted_state_file_rename(table):
    state_path = Path(table.folder, "state.json")
    draft_path = state_path.rename(f"{state_path}.draft")
    assert_rows_equal(table.read(), EXISTING_ROWS)
    draft_path.write_text(draft_path.read_text()[:20])
    assert not table.exists()


def test_grouping_by_bucket_column_avoids_shuffle(spark, rows):
    for values in ([(9, "z", 1)], EXISTING_ROWS):
        save_as_table(
            rows(*values), "bucketed_counts", Layout(("part",), ("id",)), buckets=4
        )
    totals_df = spark.table("bucketed_counts").groupBy("id").sum("n")
    assert_rows_equal(totals_df, [("a", 80), ("b", 20)])
    assert "Exchange" not in totals_df._jdf.queryExecution().executedPlan().toString()


def test_clustered_files_have_sorted_non_overlapping_ranges(spark, warehouse):
    table = warehouse.table(MART, "clustered", Layout(("part",), cluster_by=("id",)))
    unsorted_df = spark.range(3000).select(
        (col("id") % 2).alias("part"), F.hash("id").alias("id")
    )
    with configured(spark, LARGE_DATA_CONF):
        table.replace(unsorted_df)
    ids_per_file = sorted(
        pq.read_table(path)["id"].to_pylist()
        for path in list_data_files(table, "part=0")
    )
    ids = sum(ids_per_file, [])
    assert len(ids_per_file) > 1 and len(ids) == 1500 and ids == sorted(ids)
