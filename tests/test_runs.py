"""End-to-end pipeline tests through the Python API and the CLI."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from funnelmart import cli
from funnelmart.incremental.trend import TREND, trend_table
from funnelmart.marts.campaigns import COST_COLUMN, PEER_COST_COLUMN
from funnelmart.plans import Parameters, check_warehouse, offboard_client, refresh_marts
from funnelmart.plans.refresh import FULL_TREND, control_totals
from funnelmart.sinks.warehouse import MART, RAW
from funnelmart.sources import Sources
from funnelmart.sources.csv_folders import write_csv
from funnelmart.sources.spend_exports import ingest_exports
from tests.support.compare import assert_rows_equal
from tests.support.examples import EVENTS, RUN_DATE, make_example_sources
from tests.support.faults import list_data_files, stopped_while_overwriting
from tests.support.rows import (
    accounts,
    make_arrivals_df,
    campaigns,
    day,
    make_exports_df,
)

PARAMETERS = Parameters(run_date=RUN_DATE)
EXPECTED_TOTALS = [
    ("top_channels_per_client", 6, 1330),
    (TREND, 9, 11),
    (FULL_TREND, 9, 11),
    ("efficient_campaigns", 6, 7),
    ("top_accounts", 4, 2260),
]


def test_rerun_completes_interrupted_refresh(spark, warehouse):
    sources = make_example_sources(spark)
    for _ in ("first build", "later refresh"):
        with stopped_while_overwriting(trend_table(warehouse)):
            refresh_marts(sources, warehouse, PARAMETERS)
        refresh_marts(sources, warehouse, PARAMETERS)
        assert_rows_equal(control_totals(warehouse), EXPECTED_TOTALS)
    assert spark.table("stage_events").count() == 11
    assert spark.table("mart_top_accounts").count() == 4


def test_event_outside_lookback_requires_full_refresh(spark, warehouse):
    trends = [TREND, FULL_TREND]
    old_event = ("old", "k1", "c1", "2025-06-01", "click", "a1", None)
    updated_sources = make_example_sources(spark, [*EVENTS, old_event])
    refresh_marts(make_example_sources(spark), warehouse, PARAMETERS, trends)
    refresh_marts(updated_sources, warehouse, PARAMETERS, trends)
    assert_rows_equal(
        control_totals(warehouse, trends), [(TREND, 9, 11), (FULL_TREND, 10, 12)]
    )
    refresh_marts(
        updated_sources, warehouse, replace(PARAMETERS, full_refresh=True), trends
    )
    assert_rows_equal(
        control_totals(warehouse, trends), [(TREND, 10, 12), (FULL_TREND, 10, 12)]
    )


def test_future_dated_event_hides_new_events_without_lookback_guard(spark, warehouse):
    existing_events = [*EVENTS, ("typo", "k1", "c1", "2062-03-01", "click", "a1", None)]
    new_event = ("new", "k1", "c1", "2026-03-30", "click", "a1", None)
    updated_sources = make_example_sources(spark, [*existing_events, new_event])
    refresh_marts(
        make_example_sources(spark, existing_events), warehouse, PARAMETERS, [TREND]
    )
    refresh_marts(updated_sources, warehouse, PARAMETERS, [TREND])
    assert_rows_equal(control_totals(warehouse, [TREND]), [(TREND, 10, 12)])
    refresh_marts(
        updated_sources, warehouse, replace(PARAMETERS, guard_lookback=True), [TREND]
    )
    assert_rows_equal(control_totals(warehouse, [TREND]), [(TREND, 10, 13)])


def test_selective_refresh_ignores_unrelated_sources_and_marts(spark, warehouse):
    sources = make_example_sources(spark)
    refresh_marts(
        sources, warehouse, PARAMETERS, ["top_accounts", "efficient_campaigns"]
    )
    other_mart = warehouse.table(MART, "efficient_campaigns")
    files_before = list_data_files(other_mart)
    required_sources = Sources.of(
        **{name: sources.table(name) for name in ("raw_events", "raw_accounts")}
    )
    refresh_marts(
        required_sources,
        warehouse,
        Parameters(start_date=day("2026-03-06")),
        ["top_accounts"],
    )
    assert_rows_equal(
        control_totals(warehouse, ["top_accounts"]), [("top_accounts", 1, 400)]
    )
    assert list_data_files(other_mart) == files_before


def test_unknown_mart_is_rejected_before_any_write(spark, warehouse):
    with pytest.raises(ValueError, match="top_acounts"):
        refresh_marts(
            make_example_sources(spark), warehouse, only=[TREND, "top_acounts"]
        )
    assert not trend_table(warehouse).exists()


def test_quality_checks_detect_unknown_and_cross_tenant_campaigns(spark, warehouse):
    sources = make_example_sources(spark)
    refresh_marts(sources, warehouse, PARAMETERS)
    report = check_warehouse(sources, warehouse)
    null_columns = (
        "client_id",
        "campaign_id",
        "channel",
        "budget",
        COST_COLUMN,
        PEER_COST_COLUMN,
    )
    assert report.rows.count() == 44 and not report.passed
    assert_rows_equal(
        report.failed.drop("passed", "model_rows"),
        [
            *(
                ("efficient_campaigns", column, "not_null", 1)
                for column in null_columns
            ),
            ("efficient_campaigns", "campaign_id", "unique", 1),
            ("efficient_campaigns", "client_id,campaign_id", "unique_combination", 1),
            ("top_channels_per_client", "channel", "not_null", 1),
        ],
    )


@pytest.mark.parametrize("options", [[], ["--quarantine"]])
def test_cli_loads_csv_then_builds_and_checks_marts(
    spark, tmp_path, warehouse, capsys, options
):
    def run_cli(*args):
        return cli.main([*args, "--warehouse", warehouse.root])

    feed_args = []
    for feed in ("events", "campaigns", "accounts"):
        write_csv(
            make_example_sources(spark).table(f"raw_{feed}"), str(tmp_path / feed)
        )
        feed_args += [f"--{feed}", str(tmp_path / feed)]

    assert run_cli("load", *feed_args, *options) == 0
    assert run_cli("refresh", "--run-date", "2026-03-31") == 0
    assert (
        run_cli("backfill", "--first-month", "2025-11-01", "--last-month", "2025-12-01")
        == 0
    )
    assert_rows_equal(control_totals(warehouse), EXPECTED_TOTALS)
    assert run_cli("check", "--only", "stage_events") == 0
    assert run_cli("check") == 1
    assert "top_channels_per_client\tchannel\tnot_null\t1" in capsys.readouterr().out


def test_cli_builds_budget_mart_and_runs_streams(spark, tmp_path, warehouse):
    def run_cli(*args):
        assert cli.main([*args, "--warehouse", warehouse.root]) == 0

    csv_dir, spend_dir, landing_dir = (
        str(tmp_path / name) for name in ("csv", "spend", "landing")
    )
    write_csv(make_example_sources(spark).table("raw_campaigns"), csv_dir)
    make_exports_df(spark, dict(actual_spend=1000)).write.parquet(spend_dir)
    make_arrivals_df(spark, {}).write.parquet(landing_dir)

    run_cli("load", "--campaigns", csv_dir, "--ad-spend", spend_dir)
    run_cli("refresh", "--only", "budget_vs_actual", "--copy-to", "default")
    assert spark.table("default.budget_vs_actual").count() == 6
    run_cli("stream", "budget_overruns", spend_dir)
    run_cli("stream", "account_stage", landing_dir)
    warehouse.attach()
    over_budget_df = spark.sql(
        "SELECT campaign_id FROM mart_budget_vs_actual WHERE status = 'over_budget'"
    )
    assert_rows_equal(over_budget_df, [("k1",)])
    assert_rows_equal(
        spark.sql("SELECT campaign_id, overrun FROM report_budget_overruns"),
        [("k1", 100)],
    )
    assert_rows_equal(
        spark.sql("SELECT account_id, stage FROM mart_account_stage"), [("a1", "click")]
    )


@pytest.mark.parametrize("stopped", ["ad_spend", "campaigns"])
def test_offboarding_purges_all_client_data_after_interruption(
    spark, warehouse, stopped
):
    client_fields = dict(client_id="leaver")
    campaign_fields = dict(campaign_id="leaver's")
    rows = [
        {},
        client_fields | dict(event_date="2020-01-01"),
        client_fields | dict(event_date=None),
    ]
    warehouse.store(RAW, "events", make_arrivals_df(spark, *rows))
    warehouse.store(
        RAW,
        "campaigns",
        campaigns(
            spark, dict(client_id=None), client_fields, client_fields | campaign_fields
        ),
    )
    warehouse.store(RAW, "accounts", accounts(spark, client_fields))
    ingest_exports(
        make_exports_df(spark, {}, campaign_fields | dict(export_date="2026-01-01")),
        warehouse,
    )
    refresh_marts(Sources.in_warehouse(warehouse), warehouse, PARAMETERS)

    with stopped_while_overwriting(warehouse.table(RAW, stopped)):
        offboard_client("leaver", warehouse, PARAMETERS)
    cli.main(["offboard", "leaver", "--warehouse", warehouse.root])

    assert_rows_equal(spark.table("raw_ad_spend").select("campaign_id"), [("k1",)])
    assert_rows_equal(trend_table(warehouse).snapshot().select("client_id"), [("c1",)])
    for path in Path(warehouse.root).rglob("*.parquet"):
        assert "leaver" not in str(pq.ParquetFile(path).read().to_pylist()), path
