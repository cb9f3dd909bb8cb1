from funnelmart.plans import offboarding, refresh_marts
from funnelmart.plans.queries import REPORTING_PARAMETERS
from funnelmart.sinks.warehouse import RAW
from funnelmart.sources import Sources
from funnelmart.sources.spend_exports import ingest_exports
from tests.support.compare import assert_rows_equal
from tests.support.costs import generate_arrivals, measured
from tests.support.faults import configured
from tests.support.rows import accounts, make_arrivals_df, campaigns, make_exports_df


def test_stored_counts_are_exact_without_scanning_rows(spark, warehouse):
    edge_cases_df = make_arrivals_df(
        spark, {}, {}, dict(client_id=None), dict(event_id=None), dict(event_date=None)
    )
    warehouse.store(
        RAW, "events", generate_arrivals(spark, 20_000).union(edge_cases_df)
    )
    warehouse.store(RAW, "campaigns", campaigns(spark, {}, {}, dict(campaign_id=None)))
    warehouse.store(RAW, "accounts", accounts(spark))
    ingest_exports(make_exports_df(spark), warehouse)
    refresh_marts(Sources.in_warehouse(warehouse), warehouse, REPORTING_PARAMETERS)
    expected_counts = {
        name: num_rows
        for name, num_rows, _ in offboarding.stored_totals(warehouse).collect()
    }
    assert (expected_counts["raw_events"], expected_counts["raw_ad_spend"]) == (
        20_005,
        0,
    )

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        original_conf = spark.conf.getAll
        with measured(spark) as metrics:
            counts_df = offboarding.stored_counts(warehouse)
        assert spark.conf.getAll == original_conf
    assert metrics.input_rows < 100

    offboarding.offboard_client("c1", warehouse, REPORTING_PARAMETERS)
    assert spark.table("raw_events").count() == 1
    assert_rows_equal(counts_df, list(expected_counts.items()))
