from datetime import date
from unittest.mock import patch

from pyspark.sql.functions import spark_partition_id

from funnelmart.learning.snapshots import account_snapshots, past_month_starts
from funnelmart.operators import spreading
from funnelmart.scratch import checkpointed
from tests.support.costs import generate_arrivals
from tests.support.rows import accounts, campaigns


def test_snapshot_partition_size_is_bounded_with_many_accounts(spark):
    events = checkpointed(generate_arrivals(spark, 6000, 3000))
    snapshot_dates = past_month_starts(date(2025, 8, 1), 3)
    with patch.object(spreading, "ROWS_PER_TASK", 200):
        snapshots = account_snapshots(
            events, accounts(spark, {}), campaigns(spark, {}), snapshot_dates, 1
        )
    partition_sizes = [
        row[1] for row in snapshots.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000 * 4 and max(partition_sizes) < 200 * 4
