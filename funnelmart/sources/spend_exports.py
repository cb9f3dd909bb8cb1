"""Ingestion of the media agency's daily Parquet exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, spark_partition_id

from funnelmart.functions.numbers import count_where
from funnelmart.schemas import SPEND_EXPORTS
from funnelmart.sinks.table import Layout
from funnelmart.sinks.warehouse import RAW, Warehouse
from funnelmart.sources.parquet_files import validate_file_columns

EXPORT_LAYOUT = Layout(partition_by=("export_date",), rebalance=False)
ROWS_PER_FILE = 10_000_000


def read_exports(
    spark: SparkSession,
    path: str,
    since: date | None = None,
    before: date | None = None,
) -> DataFrame:
    """Read the exports under ``path`` with the declared schema, optionally filtered by date."""
    validate_file_columns(spark, path, SPEND_EXPORTS)
    exports = spark.read.schema(SPEND_EXPORTS).parquet(path)
    if since:
        exports = exports.filter(col("export_date") >= lit(since))
    if before:
        exports = exports.filter(col("export_date") < lit(before))
    return exports


def ingest_exports(exports: DataFrame, warehouse: Warehouse) -> None:
    """Write complete exports to the ``raw_ad_spend`` table.

    Each export is one partition. An export that is redelivered, or was partially written by an
    interrupted run, is overwritten without reading or rewriting any other partition.
    """
    row_count, day_count = exports.agg(
        count("*"), count_distinct("export_date")
    ).first()
    # Backfilling many small exports is dominated by file open cost, which byte sizes don't reflect.
    parallelism = warehouse.spark.sparkContext.defaultParallelism
    num_partitions = max(row_count // ROWS_PER_FILE + 1, min(day_count, parallelism))
    repartitioned = exports.repartitionByRange(
        num_partitions, "export_date", spark_partition_id()
    )
    warehouse.table(RAW, "ad_spend", EXPORT_LAYOUT).overwrite_partitions(repartitioned)


def summarise_exports(spend: DataFrame) -> DataFrame:
    """Return control totals for each stored export, for reconciliation with the agency."""
    return spend.groupBy("export_date").agg(
        count("*").alias("row_count"),
        count_where(col("campaign_id").isNull()).alias("rows_without_campaign"),
        F.sum("actual_spend").alias("total_spend"),
        F.min("spend_date").alias("first_spend_date"),
        F.max("spend_date").alias("last_spend_date"),
    )
