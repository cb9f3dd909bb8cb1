import pytest

from funnelmart.quality import audits, checks, findings, queries
from funnelmart.quality.checks import RowRule, run_checks
from funnelmart.quality.suite import DECLARED_CHECKS, make_model_resolver
from funnelmart.sinks.warehouse import MART
from funnelmart.sources import Sources
from tests.support.compare import assert_rows_equal
from tests.support.rows import accounts, ad_spend, campaigns, events, make_df


@pytest.fixture(scope="module")
def models(spark):
    child_rows = [
        ("a", 1),
        ("a", 1),
        ("A", 0),
        ("", -2),
        ("", -1),
        (None, None),
        (None, None),
    ]
    return {
        "child": make_df(spark, "key string, n int", child_rows),
        "parent": make_df(spark, "id string", [("a",), ("a",), (None,)]),
    }.__getitem__


@pytest.mark.parametrize(
    "check, violations, failures",
    [
        (*checks.not_null("child", "key"), [(None, None)] * 2, 2),
        (*checks.non_negative("child", "n"), [("", -2), ("", -1)], 2),
        (checks.unique("child", "key"), [("a", 2), ("", 2)], 2),
        (
            checks.unique_combination("child", "key", "n"),
            [("a", 1, 2), (None, None, 2)],
            2,
        ),
        (checks.accepted_values("child", "key", ["a"]), [("A", 1), ("", 2)], 2),
        (checks.accepted_values("child", "n", [-2, -1, 0, 1]), [], 0),
        (checks.relationship("child", "key", "parent", "id"), [("A", 1), ("", 2)], 3),
        (
            RowRule("child", ("key", "n"), "own", lambda k, n: (k != "") & (n < 1)),
            [("A", 0)],
            1,
        ),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_each_check_type_lists_and_counts_violations(
    models, check, violations, failures
):
    assert_rows_equal(check.violations(models), violations)
    report = run_checks(models, [check])
    assert_rows_equal(report.rows, [(*check.key, failures, failures == 0, 7)])
    assert report.passed == (failures == 0)


def test_run_checks_loads_only_selected_model_and_passes_when_empty(spark):
    events_only_resolver = make_model_resolver(Sources.of(raw_events=events(spark)))
    report = run_checks(events_only_resolver, DECLARED_CHECKS, only=["stage_events"])
    assert report.rows.count() == 8 and report.passed


def test_run_checks_rejects_model_without_checks(models):
    with pytest.raises(ValueError, match="stage_evnts"):
        run_checks(models, DECLARED_CHECKS, only=["stage_evnts"])


def test_run_checks_rejects_duplicate_checks(models):
    with pytest.raises(ValueError, match="same model"):
        run_checks(models, [checks.unique("child", "key")] * 2)


def test_row_is_reported_once_per_violated_rule(spark):
    events_df = events(
        spark, {}, *[dict(event_id="e2", event_date=None, event_type=None)] * 2
    )
    rules = checks.not_null("stage_events", "event_date", "event_type")
    violations_df = findings.find_rule_violations(
        make_model_resolver(Sources.of(raw_events=events_df)), rules
    )
    expected = [("e2", "event_date"), ("e2", "event_type")] * 2
    assert_rows_equal(violations_df.select("row_id", "column_name"), expected)


def test_shared_id_is_cross_tenant_only_for_non_owning_clients(spark):
    events_df = events(
        spark, *(dict(client_id=client_id) for client_id in ("c1", "c2", "c3", "c3"))
    )
    campaigns_df = campaigns(spark, dict(client_id="c2"), {}, {})
    assert_rows_equal(
        audits.find_cross_tenant_references(events_df, campaigns_df, accounts(spark)),
        [("campaign_id", "c3", "c1", 2, 1, None)],
    )


def test_date_within_reversed_period_counts_only_as_early(spark):
    reversed_period_df = campaigns(
        spark, dict(start_date="2026-03-10", end_date="2026-02-20")
    )
    events_df = events(spark, {}, dict(event_date="2026-03-10"), dict(event_date=None))
    out_of_period_df = audits.find_out_of_period_activity(
        events_df, reversed_period_df, ad_spend(spark, {})
    )
    assert_rows_equal(out_of_period_df, [("k1", 1, 1, 1, 0)])


def test_reconciliation_accounts_for_all_revenue(spark):
    raw_events_df = events(
        spark,
        dict(revenue_influenced=100),
        dict(revenue_influenced=10, campaign_id="unknown"),
        dict(revenue_influenced=1, account_id=None),
    )
    assert_rows_equal(
        audits.reconcile_revenue(raw_events_df, campaigns(spark, {}, {}, {})),
        [("c1", 3, 1, 111, 1, 10, 200, 310)],
    )


def test_custom_rules_report_violations_in_raw_staging_and_mart_tables(
    spark, tmp_path, warehouse
):
    spend_df = ad_spend(
        spark, dict(actual_spend=-1), dict(campaign_id=None, actual_spend=-2), {}
    )
    spend_df.write.parquet(str(tmp_path / "raw_ad_spend.parquet"))
    warehouse.store(
        MART, "own", make_df(spark, "client_id string, n int, sku int", [("c1", -3, 7)])
    )
    rules = [
        *checks.non_negative("stage_ad_spend", "actual_spend"),
        *checks.non_negative("raw_ad_spend", "actual_spend"),
        *checks.non_negative("own", "n"),
        RowRule("own", ("n",), "odd", lambda n: n % 2 != 0, row_id="sku"),
    ]
    assert_rows_equal(
        queries.check_custom(spark, str(tmp_path), rules, warehouse),
        [
            ("stage_ad_spend", "non_negative", "k1", None),
            ("raw_ad_spend", "non_negative", "k1", None),
            ("raw_ad_spend", "non_negative", None, None),
            ("own", "non_negative", None, "c1"),
            ("own", "odd", "7", "c1"),
        ],
    )


def test_selecting_a_mart_runs_its_declared_checks(spark, messy_dir):
    report_df = queries.check_selected_model(spark, messy_dir, "efficient_campaigns")
    assert_rows_equal(report_df.groupBy("model").count(), [("efficient_campaigns", 15)])
