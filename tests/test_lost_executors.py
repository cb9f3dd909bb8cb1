"""Test that results are unchanged when shuffle output is lost, as on executor failure.

Spark then reruns some map tasks and combines their output with the remaining shuffle output. This is
only correct if partitioning is deterministic: a retried task must assign each row to the same partition.
"""

import pytest
from pyspark.sql.functions import spark_partition_id

from funnelmart.analytics.audiences import company_groups
from funnelmart.marts.accounts import account_league_table
from funnelmart.marts.events import enrich_events
from funnelmart.staging import Staging
from tests.support.faults import LARGE_DATA_CONF, configured


def collect_row_reprs(df) -> list[str]:
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize(
    "build",
    [
        lambda staged: enrich_events(staged.events, staged.campaigns, staged.accounts),
        lambda staged: account_league_table(staged.events, staged.accounts),
        lambda staged: company_groups(staged.accounts),
    ],
    ids=["salted_joins", "running_totals", "iteration"],
)
def test_partitioning_is_deterministic_after_shuffle_output_loss(
    spark, messy_dir, build
):
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = jvm_context.env().mapOutputTracker()
    with configured(spark, LARGE_DATA_CONF):
        result_df = build(Staging.in_folder(spark, messy_dir)).select(
            "*", spark_partition_id()
        )
        first_shuffle_id = jvm_context.newShuffleId() + 1
        expected = collect_row_reprs(result_df)
        shuffle_ids = range(first_shuffle_id, jvm_context.newShuffleId())

        def count_incomplete_shuffles() -> int:
            return sum(
                tracker.findMissingPartitions(n).get().nonEmpty() for n in shuffle_ids
            )

        for shuffle_id in shuffle_ids:
            tracker.unregisterMapOutput(
                shuffle_id, 0, jvm_context.env().blockManager().blockManagerId()
            )
        assert count_incomplete_shuffles() == len(shuffle_ids) > 0
        assert collect_row_reprs(result_df) == expected
        assert count_incomplete_shuffles() == 0
