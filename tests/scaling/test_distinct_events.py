from unittest.mock import patch

from pyspark.sql.functions import spark_partition_id

from funnelmart.operators import spreading
from funnelmart.streaming import ingest
from tests.support.compare import assert_tables_equal
from tests.support.costs import generate_arrivals


def test_deduplicating_large_batch_keeps_partition_size_bounded(spark, warehouse):
    job = ingest.DistinctEvents(warehouse)
    events_df = job.prepare(generate_arrivals(spark, 8000))
    with (
        patch.object(spreading, "ROWS_PER_TASK", 500),
        patch.object(ingest, "append_batch", wraps=ingest.append_batch) as append_spy,
    ):
        job.process(events_df.union(events_df), 0)
    partition_sizes_df = (
        append_spy.call_args.args[1].groupBy(spark_partition_id()).count()
    )
    assert max(row[1] for row in partition_sizes_df.collect()) < 500
    assert_tables_equal(job.result(), events_df)
