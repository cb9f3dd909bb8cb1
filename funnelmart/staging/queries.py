"""Jobs that publish the staging views over a directory of Parquet sources."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from funnelmart.operators.unions import with_labels, union_all
from funnelmart.scratch import new_scratch_path
from funnelmart.sources.catalog import Sources
from funnelmart.sources.profile import profile_tables
from funnelmart.staging.models import MODELS, Staging, publish_persistent_views

# The arrival time column of each incrementally loaded source.
ARRIVAL_COLUMNS = {"raw_events": "loaded_at", "raw_ad_spend": "export_date"}


def staged_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all staging views, then query each by name for its row count."""
    staging = Staging.in_folder(spark, data_dir)
    for name in MODELS:
        staging.publish(name)
    row_count = count("*").alias("row_count")
    return union_all(
        with_labels(spark.table(name).agg(row_count), model=name) for name in MODELS
    )


def lasting_staging_views(
    spark: SparkSession, data_dir: str, published_on: date = date(2026, 2, 15)
) -> DataFrame:
    """Publish persistent views, append later source rows, and profile the views in a new session.

    The replay creates two new schemas in the session's catalog, for its sources and its views.
    """
    sources = Sources.in_folder(spark, data_dir)
    suffix = uuid.uuid4().hex
    raw_schema = f"raw_{suffix}"
    staging_schema = f"staging_{suffix}"
    post_publish_filters = {
        name: col(column) >= lit(published_on)
        for name, column in ARRIVAL_COLUMNS.items()
    }
    spark.sql(
        f"CREATE SCHEMA {raw_schema} LOCATION '{new_scratch_path(spark, 'sources')}'"
    )
    spark.sql(
        f"CREATE SCHEMA {staging_schema} LOCATION '{new_scratch_path(spark, 'staging')}'"
    )
    for name, _ in MODELS.values():
        initial_rows = sources.table(name).filter(
            ~post_publish_filters.get(name, lit(False))
        )
        initial_rows.write.saveAsTable(f"{raw_schema}.{name}", "parquet")
    publish_persistent_views(spark, raw_schema, staging_schema)
    for name, is_post_publish in post_publish_filters.items():
        sources.table(name).filter(is_post_publish).write.insertInto(
            f"{raw_schema}.{name}"
        )

    new_session = spark.newSession()
    profile = profile_tables(
        {name: new_session.table(f"{staging_schema}.{name}") for name in MODELS}
    )
    report_path = new_scratch_path(spark, "view-profile")
    profile.withColumnRenamed("table_name", "view_name").drop(
        "total_chars"
    ).write.parquet(report_path)
    return spark.read.parquet(report_path)


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the ``stage_events`` view: typed events with all four IDs."""
    return Staging.in_folder(spark, data_dir).publish("stage_events")


def stage_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the ``stage_campaigns`` view: typed campaigns with both IDs."""
    return Staging.in_folder(spark, data_dir).publish("stage_campaigns")


def stage_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the ``stage_accounts`` view: typed accounts with both IDs."""
    return Staging.in_folder(spark, data_dir).publish("stage_accounts")


def stage_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the ``stage_ad_spend`` view: typed daily spend with a campaign ID."""
    return Staging.in_folder(spark, data_dir).publish("stage_ad_spend")
