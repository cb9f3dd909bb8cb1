from unittest.mock import patch

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from funnelmart.marts.events import enrich_events, publish_enriched_events
from funnelmart.operators import spreading
from tests.support.compare import assert_rows_equal
from tests.support.costs import generate_arrivals, measured
from tests.support.faults import LARGE_DATA_CONF, configured
from tests.support.rows import accounts, campaigns


@pytest.fixture(autouse=True)
def spread_out(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


def test_events_are_shuffled_once_without_broadcast_joins(spark, warehouse):
    accounts_df = accounts(spark, *(dict(account_id=f"a{n}") for n in range(25)))
    events_df = generate_arrivals(spark, 70_000)
    with measured(spark) as metrics:
        stored_df = publish_enriched_events(
            events_df, campaigns(spark, {}), accounts_df, warehouse
        )
    assert_rows_equal(
        stored_df.groupBy("campaign_found", "account_found").count(),
        [
            (True, True, 5000),
            (True, False, 5000),
            (False, True, 30_000),
            (False, False, 30_000),
        ],
    )
    assert 0 < metrics.shuffled_rows < 1.2 * 70_000


def test_skewed_account_join_balances_partitions_and_matches_all_events(spark):
    events_df = generate_arrivals(spark, 8000, accounts=1).withColumn(
        "event_date", expr("date(NULL)")
    )
    with patch.object(spreading, "ROWS_PER_TASK", 1000):
        enriched_df = enrich_events(
            events_df, campaigns(spark), accounts(spark, dict(account_id="a0"))
        )
    matched_counts_df = (
        enriched_df.filter("account_found").groupBy(spark_partition_id()).count()
    )
    partition_sizes = [row[1] for row in matched_counts_df.collect()]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 1300
