import itertools

import pytest

from funnelmart import schemas
from funnelmart.incremental import audit, latest_events, spend, trend
from funnelmart.incremental.runs import TrendRuns
from funnelmart.marts.engagement import engagement_trend
from funnelmart.sinks import Warehouse
from funnelmart.staging import stage_events
from tests.support.compare import assert_rows_equal, assert_tables_equal
from tests.support.examples import EVENTS
from tests.support.faults import (
    list_data_files,
    stopped_before_noting,
    stopped_while_overwriting,
)
from tests.support.rows import make_arrivals_df, day, make_exports_df, make_df


def make_click(event_date, account_id="a1"):
    return ("late", "k1", "c1", event_date, "click", account_id, None)


@pytest.fixture
def staged(spark):
    return lambda rows: stage_events(make_df(spark, schemas.EVENTS, rows))


@pytest.fixture
def table(warehouse, staged):
    """Build the example trend table. Its latest month is March 2026, so a refresh starts in January."""
    table = trend.trend_table(warehouse)
    trend.refresh_trend(staged(EVENTS), table)
    return table


def test_incremental_refresh_matches_full_refresh_within_lookback(table, staged):
    events = staged(
        [
            *EVENTS,
            make_click("2026-02-10"),
            make_click("2026-01-01", "new"),
            make_click("2026-04-02"),
        ]
    )
    december_files = list_data_files(table, "event_month=2025-12-01")
    for _ in range(2):
        trend.refresh_trend(events, table)
        assert_tables_equal(table.read(), engagement_trend(events))
    assert list_data_files(table, "event_month=2025-12-01") == december_files


def test_refresh_carries_previous_month_across_long_gap(warehouse, staged):
    table = trend.trend_table(warehouse)
    initial_rows = [make_click("2019-05-01"), make_click("2026-03-01", "a2")]
    trend.refresh_trend(staged(initial_rows), table)
    trend.refresh_trend(
        staged([*initial_rows, make_click("2026-03-09"), make_click("2026-03-10")]),
        table,
    )
    assert_rows_equal(
        table.read().filter("mom_change = 1"),
        [("c1", "a1", day("2026-03-01"), 2, 1, 1)],
    )


def test_previous_month_is_null_at_cutoff_without_carry_previous(table, staged):
    trend.refresh_trend(staged(EVENTS), table, carry_previous=False)
    january_df = table.read().filter("event_month = '2026-01-01'")
    assert_rows_equal(january_df, [("c1", "a1", day("2026-01-01"), 1, None, None)])


@pytest.mark.parametrize(
    "repair",
    [
        lambda events, table: trend.refresh_trend(events, table, full_refresh=True),
        lambda events, table: trend.refresh_trend(events, table, months=3),
        lambda events, table: trend.backfill_trend(
            events, table, *[day("2025-12-15")] * 2
        ),
    ],
    ids=["full_refresh", "longer_lookback", "backfill"],
)
def test_late_event_outside_lookback_causes_drift_until_repaired(table, staged, repair):
    events = staged([*EVENTS, make_click("2025-12-05")])
    trend.refresh_trend(events, table)
    assert_rows_equal(
        audit.trend_drift(table.read(), events).drop("client_id", "account_id"),
        [
            (day("2025-12-01"), "count", 2, 3, 1, 1),
            (day("2026-01-01"), "previous", 1, 1, 2, 3),
        ],
    )
    repair(events, table)
    assert_tables_equal(table.read(), engagement_trend(events))


def test_deleted_events_leave_stale_rows_until_month_is_rebuilt(table, staged):
    events = staged([row for row in EVENTS if row[0] != "e10"])
    trend.refresh_trend(events, table)
    drift_df = audit.trend_drift(table.read(), events)
    assert_rows_equal(drift_df.select("account_id", "drift"), [("a4", "stale")])
    trend.rebuild_months(events, table, day("2026-03-01"))
    assert_tables_equal(table.read(), engagement_trend(events))


def test_refresh_of_empty_table_loads_all_dated_events(table, staged):
    table.replace(engagement_trend(staged([])))
    trend.refresh_trend(
        staged([*EVENTS, make_click(None), make_click("1899-12-30")]), table
    )
    assert_tables_equal(table.read(), engagement_trend(staged(EVENTS)))


def test_backfill_rejects_empty_date_range(table, staged):
    with pytest.raises(ValueError, match="no month"):
        trend.backfill_trend(
            staged(EVENTS), table, day("2026-02-01"), day("2026-01-01")
        )


@pytest.mark.parametrize("stop", [stopped_before_noting, stopped_while_overwriting])
def test_restarted_run_writes_same_log_as_uninterrupted_run(
    warehouse, table, staged, stop
):
    events = staged([*EVENTS, make_click("2026-05-01")])
    with stop(table):
        TrendRuns(table, warehouse).run(1, events)
    runs = TrendRuns(table, warehouse)
    runs.run(1, events)
    assert_tables_equal(table.read(), engagement_trend(events))
    assert_rows_equal(runs.log.read(), [(1, day("2026-01-01"), 8, 10, 12)])


def test_upsert_keeps_latest_version_regardless_of_load_order(spark):
    first_batch = make_arrivals_df(
        spark,
        dict(loaded_at="2026-01-05", revenue_influenced=5),
        dict(event_id="tied", loaded_at="2026-01-05", revenue_influenced=-1),
    )
    second_batch = make_arrivals_df(
        spark,
        dict(loaded_at="2026-03-05", revenue_influenced=None),
        dict(event_id="tied", loaded_at="2026-01-05", revenue_influenced=None),
    )
    for batches in itertools.permutations([first_batch, second_batch]):
        table = latest_events.latest_events_table(Warehouse.scratch(spark))
        for batch in (*batches, batches[0]):
            latest_events.upsert_latest_events(batch, table)
        latest_df = table.read().select("event_id", "revenue_influenced")
        assert_rows_equal(latest_df, [("e1", None), ("tied", -1)])


SPEND_ROWS = [
    dict(spend_date="2025-11-03", export_date="2025-11-04", actual_spend=100),
    dict(spend_date="2025-12-03", export_date="2025-12-04", actual_spend=70),
    dict(spend_date=None, export_date="2026-01-04", actual_spend=5),
    dict(spend_date="2026-01-03", export_date="2026-01-04", actual_spend=8),
]


def test_late_credit_updates_only_its_spend_date(spark, warehouse):
    credit = dict(spend_date="2025-11-03", export_date="2026-03-01", actual_spend=-30)
    job = spend.DailySpend(warehouse)
    job.refresh(make_exports_df(spark, *SPEND_ROWS))
    december_files = list_data_files(job.table, "spend_month=2025-12-01")
    changes_df = job.merge(make_exports_df(spark, *SPEND_ROWS, credit))
    assert_rows_equal(changes_df, [("k1", day("2025-11-03"), 100, 70, "updated")])
    assert list_data_files(job.table, "spend_month=2025-12-01") == december_files


@pytest.mark.parametrize("stopped", ["table", "register"])
def test_retry_with_late_corrected_and_removed_spend_matches_full_rebuild(
    spark, warehouse, stopped
):
    late_row = dict(spend_date="2025-10-01", export_date="2025-10-02", actual_spend=9)
    exports_df = make_exports_df(
        spark, late_row, SPEND_ROWS[0] | dict(actual_spend=40), *SPEND_ROWS[1:3]
    )
    job = spend.DailySpend(warehouse)
    job.refresh(make_exports_df(spark, *SPEND_ROWS))
    with stopped_before_noting(getattr(job, stopped)):
        job.refresh(exports_df)
    job.refresh(exports_df)
    assert_rows_equal(
        job.result().select("spend_date", "net_spend"),
        [
            (day("2025-10-01"), 9),
            (day("2025-11-03"), 40),
            (day("2025-12-03"), 70),
            (None, 5),
        ],
    )


def test_older_delivery_does_not_overwrite_newer_delivery(spark, warehouse):
    job = spend.DailySpend(warehouse)
    for amount, delivered_at in ((3, "2026-04-03"), (2, "2026-04-02"), (1, None)):
        delivery_rows = [("k1", "2026-03-01", amount, "2026-03-02", delivered_at)]
        job.refresh(make_df(spark, schemas.SPEND_DELIVERIES, delivery_rows))
    assert_rows_equal(
        job.result(), [("k1", day("2026-03-01"), 3, 1, day("2026-03-02"))]
    )
