from unittest.mock import patch

from pyspark.sql.functions import col, spark_partition_id

from funnelmart.incremental.spend import DailySpend
from funnelmart.operators import spreading
from funnelmart.sinks import Layout, keyed
from funnelmart.sinks.warehouse import MART
from tests.support.compare import assert_rows_equal
from tests.support.costs import measured
from tests.support.faults import LARGE_DATA_CONF, configured


def test_spend_aggregation_keeps_partition_size_bounded(spark, warehouse):
    exports_df = spark.range(0, 20_000, numPartitions=2).selectExpr(
        "'k' || id AS campaign_id",
        "DATE '2026-01-01' AS spend_date",
        "CAST(2 AS DECIMAL(28, 6)) AS actual_spend",
        "DATE '2026-01-02' AS export_date",
    )
    with (
        configured(spark, LARGE_DATA_CONF),
        patch.object(spreading, "ROWS_PER_TASK", 1000),
        DailySpend(warehouse)._restated_days(exports_df) as daily_spend_df,
    ):
        assert_rows_equal(daily_spend_df.groupBy("net_spend").count(), [(2, 20_000)])
        assert (
            max(
                row[1]
                for row in daily_spend_df.groupBy(spark_partition_id())
                .count()
                .collect()
            )
            < 1200
        )


def test_empty_partition_check_shuffles_partition_values_not_stored_rows(
    spark, warehouse
):
    table = warehouse.table(MART, "days", Layout(("month",)))
    days_df = spark.range(20_000).withColumn("month", col("id") % 2)
    table.replace(days_df)
    shuffled_rows = []
    # The last batch is delete-only for its partition, so it needs an extra join on the stored keys.
    for ids, delete_condition in (
        ("0, 1, 2", None),
        ("0, 1, 2", col("id") == 0),
        ("4", col("id") == 4),
    ):
        with configured(spark, LARGE_DATA_CONF), measured(spark) as metrics:
            keyed.upsert(
                table, days_df.filter(f"id IN ({ids})"), ["id"], delete_condition
            )
        shuffled_rows.append(metrics.shuffled_rows)
    assert table.read().count() == 19_998
    assert (
        shuffled_rows[1] - shuffled_rows[0] < 100
        and shuffled_rows[2] - shuffled_rows[0] / 2 < 10_000 + 100
    )
