"""Client offboarding: delete a client's data from the stored raw tables and from every mart."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, every

from funnelmart.functions.numbers import sum_money
from funnelmart.operators.joins import lookup
from funnelmart.operators.unions import with_labels, union_all
from funnelmart.plans.refresh import MARTS, Parameters, control_totals, refresh_marts
from funnelmart.schemas import CONTROL_COLUMNS, CSV_FEEDS
from funnelmart.scratch import checkpointed
from funnelmart.sinks.warehouse import MART, RAW, Warehouse
from funnelmart.sources.catalog import Sources
from funnelmart.threads import run_concurrently

# Only the DataSource V2 Parquet reader can compute counts from file footers.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def offboard_client(
    client_id: str, warehouse: Warehouse, parameters: Parameters = Parameters()
) -> None:
    """Delete a client's events, campaigns, accounts and spend, and rebuild the stored marts.

    Spend is deleted only if its campaign id belongs exclusively to this client. It is deleted
    first, while the campaigns still record ownership, so an interrupted run can be safely retried.
    Quarantined lines, daily spend and streaming tables belong to other jobs and are not modified.
    """
    is_target_client = col("client_id").eqNullSafe(client_id)
    raw_tables = {
        name: warehouse.table(RAW, name).as_stored() for name in CONTROL_COLUMNS
    }
    if raw_tables["ad_spend"].exists():
        campaigns = raw_tables["campaigns"].read()
        ownership = campaigns.groupBy("campaign_id").agg(
            every(is_target_client).alias("gone")
        )
        exclusive_campaigns = ownership.filter("gone").select("campaign_id")
        raw_tables["ad_spend"].rewrite(
            lookup(
                raw_tables["ad_spend"].read(),
                exclusive_campaigns,
                ["campaign_id"],
                "left_anti",
            )
        )
        raw_tables["ad_spend"].publish()

    def delete_client_rows(feed: str) -> None:
        raw_tables[feed].rewrite(raw_tables[feed].read().filter(~is_target_client))
        raw_tables[feed].publish()

    run_concurrently(warehouse.spark, delete_client_rows, CSV_FEEDS)
    existing_marts = [name for name in MARTS if warehouse.table(MART, name).exists()]
    full_refresh_parameters = replace(parameters, full_refresh=True)
    refresh_marts(
        Sources.in_warehouse(warehouse),
        warehouse,
        full_refresh_parameters,
        existing_marts,
    )


def stored_totals(warehouse: Warehouse) -> DataFrame:
    """Return ``table_name``, ``row_count`` and ``control_total`` per raw table and core mart."""
    totals = [control_totals(warehouse).withColumnRenamed("mart", "table_name")]
    for name, column in CONTROL_COLUMNS.items():
        table = warehouse.table(RAW, name)
        measures = count("*").alias("row_count"), sum_money(column).alias(
            "control_total"
        )
        totals.append(
            with_labels(table.snapshot().agg(*measures), table_name=table.name)
        )
    return union_all(totals)


def stored_counts(warehouse: Warehouse) -> DataFrame:
    """Checkpoint the current row counts of :func:`stored_totals`, reading only file metadata."""
    with _enable_aggregate_pushdown(warehouse.spark):
        return checkpointed(stored_totals(warehouse).drop("control_total"))


@contextmanager
def _enable_aggregate_pushdown(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in _AGGREGATE_PUSHDOWN_CONF}
    try:
        for key, value in _AGGREGATE_PUSHDOWN_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
