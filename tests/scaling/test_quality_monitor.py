from funnelmart.streaming.ingest import QualityMonitor
from tests.support.compare import assert_rows_equal
from tests.support.costs import generate_arrivals, measured
from tests.support.rows import accounts, campaigns


def test_task_input_bytes_are_bounded_by_input_file_size(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    events = generate_arrivals(spark, 70_000, accounts=10_000)
    events.withColumn("event_id", events.client_id).coalesce(1).write.parquet(
        str(landing_dir)
    )
    (input_file,) = landing_dir.glob("*.parquet")
    job = QualityMonitor(warehouse, campaigns(spark, {}), accounts(spark, {}))
    with measured(spark) as metrics:
        job.process(job.prepare(spark.read.parquet(str(landing_dir))), 0)
    totals = (
        job.result()
        .groupBy()
        .sum("rows_loaded", "unknown_campaigns", "unknown_accounts")
    )
    assert_rows_equal(totals, [(70_000, 60_000, 69_993)])
    assert 0 < metrics.task_input_bytes < 1.2 * input_file.stat().st_size
