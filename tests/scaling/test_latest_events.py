import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, month

from funnelmart.incremental import latest_events
from funnelmart.staging import stage_arrivals
from tests.support.compare import assert_rows_equal, assert_tables_equal
from tests.support.costs import generate_arrivals, measured
from tests.support.faults import (
    LARGE_DATA_CONF,
    configured,
    stopped_before_noting,
    stopped_while_overwriting,
)
from tests.support.rows import make_arrivals_df, day


def test_small_upsert_does_not_shuffle_stored_events(spark, warehouse):
    history_df = generate_arrivals(spark, 20_000)
    table = latest_events.latest_events_table(warehouse)
    time_shift = expr("make_dt_interval(if(revenue_influenced % 2 = 0, 200, -200))")
    updates_df = history_df.filter("revenue_influenced < 113")
    updates_df = updates_df.withColumn("loaded_at", col("loaded_at") + time_shift)
    latest_events.upsert_latest_events(history_df, table)
    with measured(spark) as metrics:
        latest_events.upsert_latest_events(updates_df.union(updates_df), table)
    expected_df = latest_events.latest_versions(history_df.union(updates_df))
    assert_tables_equal(table.read().drop(latest_events.PARTITION_COLUMN), expected_df)
    assert 0 < metrics.shuffled_rows < 5_000


def test_incremental_load_scans_source_once(spark, warehouse):
    source_df = generate_arrivals(spark, 50_000)
    table = latest_events.latest_events_table(warehouse)
    latest_events.upsert_latest_events(
        source_df.filter("revenue_influenced < 200"), table
    )
    with measured(spark) as metrics:
        latest_events.upsert_latest_events(
            source_df.filter("revenue_influenced < 400"), table
        )
    assert table.read().count() == 400
    assert 50_000 <= metrics.input_rows < 2 * 50_000


def test_hot_key_does_not_cause_shuffle_skew(spark, warehouse):
    event_id = expr("if(revenue_influenced < 200, event_id, 'hot')")
    batch_df = generate_arrivals(spark, 20_000).withColumn("event_id", event_id)
    table = latest_events.latest_events_table(warehouse)
    latest_events.upsert_latest_events(
        batch_df.filter("revenue_influenced < 300"), table
    )
    with configured(spark, LARGE_DATA_CONF), measured(spark) as metrics:
        latest_events.upsert_latest_events(
            batch_df.union(batch_df).union(batch_df), table
        )
    assert_tables_equal(
        table.read().drop(latest_events.PARTITION_COLUMN),
        latest_events.latest_versions(batch_df),
    )
    assert metrics.task_shuffle_rows < 1_000


def make_event_versions_df(spark, *rows):
    columns = ("event_id", "loaded_at", "revenue_influenced")
    return stage_arrivals(
        make_arrivals_df(spark, *(dict(zip(columns, row)) for row in rows))
    )


@pytest.mark.parametrize(
    "stop, settings",
    [(stopped_before_noting, {}), (stopped_while_overwriting, LARGE_DATA_CONF)],
)
def test_retried_upsert_keeps_one_row_per_id_in_original_partition(
    spark, warehouse, stop, settings
):
    first_batch_df = make_event_versions_df(
        spark, ("stays", "2026-01-20", 1), ("", "2026-01-20", 2)
    )
    second_batch_df = make_event_versions_df(
        spark,
        ("stays", "2025-12-05", 3),
        *[("", "2026-02-05", 4), ("", "2026-03-05", None)],
        *[("new", "2026-02-05", 5), ("new", "2026-03-05", 6), ("new", "2026-03-05", 6)],
        *[(None, "2026-03-05", 7)] * 2,
    )
    table = latest_events.latest_events_table(warehouse)
    with configured(spark, settings):
        latest_events.upsert_latest_events(first_batch_df, table)
        with stop(table):
            latest_events.upsert_latest_events(second_batch_df, table)
        for batch_df in (second_batch_df, second_batch_df.limit(0)):
            latest_events.upsert_latest_events(batch_df, table)
    january = day("2026-01-01")
    march = day("2026-03-01")
    assert_rows_equal(
        table.read().select(
            "event_id", "revenue_influenced", latest_events.PARTITION_COLUMN
        ),
        [("stays", 1, january), ("", None, january), ("new", 6, march)],
    )


def test_hash_collisions_do_not_merge_distinct_ids(spark, warehouse, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda column: length(column).cast("long"))
    first_batch_df = make_event_versions_df(
        spark, ("e1", "2026-01-05", 1), ("e2", "2026-02-05", 2)
    )
    second_batch_df = make_event_versions_df(
        spark, ("e1", "2026-03-05", 3), ("e3", "2026-03-05", 4)
    )
    table = latest_events.latest_events_table(warehouse)
    for batch_df in (first_batch_df.limit(0), first_batch_df, second_batch_df):
        latest_events.upsert_latest_events(batch_df, table)
    result_df = table.read().select(
        "event_id", "revenue_influenced", month(latest_events.PARTITION_COLUMN)
    )
    assert_rows_equal(result_df, [("e1", 3, 1), ("e2", 2, 2), ("e3", 4, 3)])
