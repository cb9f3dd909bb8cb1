"""Tests that streaming output is unaffected by batch boundaries, interruptions and replays."""

import os
import shutil
from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from funnelmart.domain import REPORTING_DATE
from funnelmart.marts import sql as marts_sql
from funnelmart.staging import Staging
from funnelmart.streaming import sql
from funnelmart.streaming.budget import BudgetOverruns
from funnelmart.streaming.engagement import (
    DailyEngagement,
    EngagementTrend,
    TopChannels,
)
from funnelmart.streaming.funnel import AccountStage, ClickToConversion
from funnelmart.streaming.ingest import DistinctEvents, QualityMonitor, StageEvents
from funnelmart.streaming.job import CheckpointMismatchError
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    assert_tables_equal,
)
from tests.support.faults import list_data_files, stopped_while_overwriting
from tests.support.rows import make_arrivals_df, campaigns, day, make_exports_df

SQL_BY_JOB = {
    StageEvents: sql.ROUTED_EVENTS,
    DistinctEvents: sql.DISTINCT_EVENTS,
    QualityMonitor: sql.DAILY_QUALITY,
    EngagementTrend: marts_sql.ACCOUNT_ENGAGEMENT_TREND,
    DailyEngagement: sql.DAILY_ENGAGEMENT,
    TopChannels: marts_sql.TOP_CHANNELS_PER_CLIENT,
    AccountStage: sql.ACCOUNT_STAGE,
    ClickToConversion: sql.CLICK_TO_CONVERSION,
    BudgetOverruns: sql.BUDGET_OVERRUNS,
}


@pytest.fixture(params=SQL_BY_JOB, ids=lambda job_type: job_type.name)
def job(request, spark, warehouse, messy_dir):
    job_type = request.param
    inputs = map(Staging.in_folder(spark, messy_dir).model, job_type.static_inputs)
    options = {"run_date": REPORTING_DATE} if job_type is TopChannels else {}
    return job_type(warehouse, *inputs, **options)


@pytest.fixture
def deliveries(job, messy_dir):
    """Split the job's input into three batches. Events are unordered; exports are in date order."""
    if isinstance(job, BudgetOverruns):
        spend = pq.read_table(f"{messy_dir}/raw_ad_spend.parquet")
        export_date = pc.field("export_date")
        bounds = [date.min, date(2025, 10, 1), date(2026, 1, 1), date.max]
        return [
            spend.filter((export_date >= a) & (export_date < b))
            for a, b in zip(bounds, bounds[1:])
        ]
    events = pq.read_table(f"{messy_dir}/raw_events.parquet")
    return [events[:700], events[700:-20], events[-20:]]


def run_batches(job, *batches):
    for batch_id, batch_df in enumerate(batches):
        job.process(job.prepare(batch_df), batch_id)
    return job.result()


def test_result_is_consistent_across_batches_restarts_and_replays(
    job, deliveries, tmp_path, messy_dir
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    pq.write_table(deliveries[0], landing_dir / "0.parquet")
    job.catch_up(str(landing_dir))

    # Delete the commit marker so Spark treats the batch as incomplete and replays it.
    for marker in Path(job.warehouse.progress_folder(job.name), "commits").iterdir():
        marker.unlink()
    for n, batch in enumerate([deliveries[0][:0], *deliveries[1:]], start=1):
        pq.write_table(batch, landing_dir / f"{n}.parquet")
        os.utime(landing_dir / f"{n}.parquet", (n, n))

    result_df = job.catch_up(str(landing_dir), files_per_batch=1)
    assert_matches_sql(result_df, SQL_BY_JOB[type(job)], messy_dir)


def test_batch_is_applied_exactly_once_after_any_interrupted_write(
    spark, job, deliveries, messy_dir
):
    first_df, second_df, third_df = (
        job.prepare(spark.createDataFrame(d, job.schema)) for d in deliveries
    )
    job.process(first_df, 0)
    for table in job.tables:
        with stopped_while_overwriting(table):
            job.process(second_df, 1)
    job.process(second_df, 1)
    job.process(third_df, 2)
    assert_matches_sql(job.result(), SQL_BY_JOB[type(job)], messy_dir)


def test_deduplicates_after_compaction_and_replay(spark, warehouse):
    job = DistinctEvents(warehouse)
    batches = [
        make_arrivals_df(spark, dict(event_id=event_id), {})
        for event_id in ("e2", "e3", "e4", "e3")
    ]
    run_batches(job, *batches[:3])
    job.compact()
    assert {path.parent.name for path in list_data_files(job.table)} == {
        "batch_id=0",
        "batch_id=2",
    }
    for batch_id in (2, 3):
        job.process(job.prepare(batches[batch_id]), batch_id)
    assert_rows_equal(
        job.result().select("event_id"), [("e1",), ("e2",), ("e3",), ("e4",)]
    )


def test_polling_stream_picks_up_new_files(spark, warehouse, tmp_path):
    job = AccountStage(warehouse)
    landing_dir = str(tmp_path / "landing")
    make_arrivals_df(spark, {}).write.parquet(landing_dir)
    query = job.start(landing_dir, every="100 milliseconds")
    try:
        query.processAllAvailable()
        make_arrivals_df(spark, dict(event_type="form_fill")).write.mode(
            "append"
        ).parquet(landing_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.result().select("stage", "event_count"), [("form_fill", 2)])


def test_restart_fails_when_checkpoint_or_table_is_missing(spark, warehouse, tmp_path):
    job = StageEvents(warehouse)
    landing_dir = str(tmp_path / "landing")
    make_arrivals_df(spark, {}).write.parquet(landing_dir)
    job.catch_up(landing_dir)
    make_arrivals_df(spark, {}).write.mode("append").parquet(landing_dir)

    shutil.rmtree(job.staged.folder)
    with pytest.raises(StreamingQueryException, match="earlier batches"):
        job.catch_up(landing_dir)
    shutil.rmtree(warehouse.progress_folder(job.name))
    with pytest.raises(CheckpointMismatchError):
        job.catch_up(landing_dir)


def test_late_event_updates_only_its_month_and_next_active_month(spark, warehouse):
    job = EngagementTrend(warehouse)
    run_batches(
        job,
        make_arrivals_df(spark, *(dict(event_date=f"2025-0{n}-01") for n in (1, 5, 9))),
    )
    files_before = list_data_files(job.table)
    job.process(job.prepare(make_arrivals_df(spark, dict(event_date="2025-01-20"))), 1)
    assert_rows_equal(
        job.result().select("total_events", "mom_change"), [(2, None), (1, -1), (1, 0)]
    )
    written_df = job.table.read().filter("batch_id = 1").select("event_month")
    assert_rows_equal(written_df, [(day("2025-01-01"),), (day("2025-05-01"),)])
    assert files_before < list_data_files(job.table)


@pytest.mark.parametrize("job_type", [AccountStage, EngagementTrend, ClickToConversion])
def test_batches_write_only_changed_keys_until_compaction(spark, warehouse, job_type):
    def make_batch(account_numbers):
        event_types = ("click", "form_fill")
        rows = (
            dict(account_id=f"a{n}", event_type=t)
            for n in account_numbers
            for t in event_types
        )
        return make_arrivals_df(spark, *rows)

    job = job_type(warehouse)
    expected = run_batches(
        job, make_batch(range(500)), make_batch([1, 2, 600]), make_batch([2])
    ).toArrow()
    assert_rows_equal(
        job.table.read().groupBy("batch_id").count(), [(0, 500), (1, 3), (2, 1)]
    )
    job.compact()
    assert_rows_equal(job.table.read().groupBy("batch_id").count(), [(0, 501), (2, 1)])
    job.process(job.prepare(make_batch([2])), 2)
    warehouse.attach()
    assert_tables_equal(spark.table(job.table.name), expected)


@pytest.mark.parametrize("column", ["account_id", "loaded_at", "revenue_influenced"])
def test_input_file_with_missing_column_fails_batch(spark, warehouse, tmp_path, column):
    job = EngagementTrend(warehouse)
    landing_dir = str(tmp_path / "landing")
    make_arrivals_df(spark, {}).drop(column).write.parquet(landing_dir)
    with pytest.raises(StreamingQueryException, match=f"lacks the columns {column}"):
        job.catch_up(landing_dir)
    assert not job.table.exists()


def test_late_arriving_click_is_matched_to_conversion(spark, warehouse):
    conversion_df = make_arrivals_df(
        spark, dict(event_type="form_fill", event_date="2026-03-02")
    )
    clicks_df = make_arrivals_df(
        spark, dict(event_date="2026-01-31"), dict(event_date="2026-01-30")
    )
    assert_rows_equal(
        run_batches(ClickToConversion(warehouse), conversion_df, clicks_df),
        [("c1", "a1", "k1", day("2026-03-02"), 1, 1, day("2026-01-31"), 30)],
    )


def test_removes_channel_that_drops_out_of_top_three(spark, warehouse):
    def make_conversion(channel, revenue):
        return dict(
            campaign_id=channel, event_type="form_fill", revenue_influenced=revenue
        )

    channels = ("email", "google", "content", "display")
    campaigns_df = campaigns(
        spark, *(dict(campaign_id=name, channel=name) for name in channels)
    )
    ranking_df = run_batches(
        TopChannels(warehouse, campaigns_df, REPORTING_DATE),
        make_arrivals_df(
            spark,
            make_conversion("email", 3),
            make_conversion("google", 2),
            make_conversion("content", 1),
        ),
        make_arrivals_df(spark, make_conversion("display", 9)),
    )
    actual_df = ranking_df.select("channel_rank", "channel")
    assert_rows_equal(actual_df, [(1, "display"), (2, "email"), (3, "google")])


def test_overrun_alert_is_emitted_once_and_never_retracted(spark, warehouse):
    spend_by_date = {
        "2026-03-01": 100,
        "2026-03-02": 1,
        "2026-03-03": -50,
        "2026-03-04": 500,
    }
    alerts_df = run_batches(
        BudgetOverruns(warehouse, campaigns(spark, dict(budget=100), dict(budget=60))),
        *(
            make_exports_df(spark, dict(export_date=dt, actual_spend=n))
            for dt, n in spend_by_date.items()
        ),
    )
    assert_rows_equal(alerts_df, [("k1", day("2026-03-02"), 100, 101, 1)])


def test_events_outside_lookback_are_routed_to_late_events_table(spark, warehouse):
    job = DailyEngagement(warehouse)
    load_dates = ("2026-03-31", "2026-04-01")
    rows = [
        dict(event_id=dt, event_date="2026-01-01", loaded_at=dt) for dt in load_dates
    ]
    assert_rows_equal(
        run_batches(job, make_arrivals_df(spark, *rows)),
        [("c1", day("2026-01-01"), 1, 0, 0, 1)],
    )
    assert_rows_equal(job.late_events.read().select("event_id"), [("2026-04-01",)])
