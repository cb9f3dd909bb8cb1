"""End-to-end runs over a folder of Parquet sources, each into a new warehouse in shared storage."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from funnelmart.domain import REPORTING_DATE
from funnelmart.incremental.queries import FIRST_RUN
from funnelmart.operators.filters import filter_loaded_before
from funnelmart.plans import offboarding, refresh, workflow
from funnelmart.plans.refresh import Parameters
from funnelmart.quality.suite import DECLARED_CHECKS
from funnelmart.schemas import CONTROL_COLUMNS
from funnelmart.sinks.warehouse import RAW, Warehouse
from funnelmart.sources.catalog import Sources
from funnelmart.sources.csv_lines import get_lines_by_feed

REPORTING_PARAMETERS = Parameters(run_date=REPORTING_DATE)


def refresh_marts(
    spark: SparkSession, data_dir: str, parameters: Parameters = REPORTING_PARAMETERS
) -> DataFrame:
    """Build all five core marts and return each one's row count and control total."""
    warehouse = Warehouse.scratch(spark)
    built_marts = refresh.refresh_marts(
        Sources.in_folder(spark, data_dir), warehouse, parameters
    )
    return refresh.control_totals(warehouse, built_marts)


def refresh_selected_marts(
    spark: SparkSession,
    data_dir: str,
    only: tuple[str, ...] = ("top_accounts",),
    parameters: Parameters = replace(REPORTING_PARAMETERS, start_date=date(2025, 1, 1)),
    first_run: date = FIRST_RUN,
) -> DataFrame:
    """Replay a full build as of ``first_run``, then refresh selected marts with ``parameters``.

    Returns each mart's row count and control total, and whether the second run refreshed it.
    """
    sources = Sources.in_folder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    initial_sources = sources.replacing(
        raw_events=filter_loaded_before(sources.table("raw_events"), first_run)
    )
    built_marts = refresh.refresh_marts(
        initial_sources, warehouse, REPORTING_PARAMETERS
    )
    refreshed_marts = refresh.refresh_marts(sources, warehouse, parameters, only)
    totals = refresh.control_totals(
        warehouse, dict.fromkeys(built_marts + refreshed_marts)
    )
    return totals.withColumn("refreshed", col("mart").isin(refreshed_marts))


def check_suite(
    spark: SparkSession, data_dir: str, parameters: Parameters = REPORTING_PARAMETERS
) -> DataFrame:
    """Build and store the marts that have checks, then run all declared checks."""
    sources = Sources.in_folder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    marts_with_checks = refresh.MARTS.keys() & {
        check.model for check in DECLARED_CHECKS
    }
    refresh.refresh_marts(sources, warehouse, parameters, marts_with_checks)
    return workflow.check_warehouse(sources, warehouse).rows.drop("model_rows")


def load_build_and_check(
    spark: SparkSession, data_dir: str, parameters: Parameters = REPORTING_PARAMETERS
) -> DataFrame:
    """Load the raw CSV lines, build the marts from them, and run all declared checks."""
    lines = get_lines_by_feed(Sources.in_folder(spark, data_dir))
    return workflow.load_build_and_check(
        lines, Warehouse.scratch(spark), parameters
    ).rows


def offboard_client(
    spark: SparkSession,
    data_dir: str,
    client_id: str | None = None,
    parameters: Parameters = REPORTING_PARAMETERS,
) -> DataFrame:
    """Store the sources and marts, offboard a client, and report row counts before and after.

    ``client_id`` defaults to the client with the most events, with ties going to the lowest id.
    """
    sources = Sources.in_folder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for name in CONTROL_COLUMNS:
        warehouse.store(RAW, name, sources.table(f"{RAW}_{name}"))
    refresh.refresh_marts(Sources.in_warehouse(warehouse), warehouse, parameters)
    initial_counts = offboarding.stored_counts(warehouse)

    event_counts = sources.table("raw_events").groupBy("client_id").count().dropna()
    ranked_clients = event_counts.orderBy(desc("count"), "client_id").select(
        "client_id"
    )
    for (target_client_id,) in (
        ranked_clients.take(1) if client_id is None else [(client_id,)]
    ):
        offboarding.offboard_client(target_client_id, warehouse, parameters)
    totals_after = offboarding.stored_totals(warehouse).withColumnRenamed(
        "row_count", "rows_after"
    )
    counts_before = initial_counts.select(
        "table_name", col("row_count").alias("rows_before")
    )
    return counts_before.join(totals_after, "table_name")
