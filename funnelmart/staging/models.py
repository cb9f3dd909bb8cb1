"""Staging models, which only conform raw data to a schema and drop rows with a null ID.

Duplicates, unknown values and implausible dates are preserved for the quality checks to report.
Staging models are lazy, so a mart's filters and projections are pushed down to the raw files.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelmart import schemas
from funnelmart.functions.casts import conform_to_schema, require_columns, strict_casts
from funnelmart.operators.filters import drop_null_keys
from funnelmart.sources.catalog import Sources


def stage(raw: DataFrame, schema: StructType) -> DataFrame:
    """Drop rows with any null ID and conform the rest to ``schema``."""
    require_columns(raw, schema.names)
    return conform_to_schema(drop_null_keys(raw, schemas.id_columns(schema)), schema)


def stage_events(raw: DataFrame) -> DataFrame:
    """Stage engagement events with non-null event, campaign, client and account IDs."""
    return stage(raw, schemas.EVENTS)


def stage_arrivals(raw: DataFrame) -> DataFrame:
    """Stage events with their arrival time, for jobs that handle late-arriving data."""
    return stage(raw, schemas.ARRIVING_EVENTS)


def stage_campaigns(raw: DataFrame) -> DataFrame:
    """Stage campaigns with non-null campaign and client IDs."""
    return stage(raw, schemas.CAMPAIGNS)


def stage_accounts(raw: DataFrame) -> DataFrame:
    """Stage accounts with non-null account and client IDs."""
    return stage(raw, schemas.ACCOUNTS)


def stage_ad_spend(raw: DataFrame) -> DataFrame:
    """Stage daily spend with a non-null campaign ID."""
    return stage(raw, schemas.AD_SPEND)


def stage_exports(raw: DataFrame) -> DataFrame:
    """Stage spend with its export date, for jobs that track individual exports."""
    return stage(raw, schemas.SPEND_EXPORTS)


# Maps each staging model to its source table and schema.
MODELS = {
    "stage_events": ("raw_events", schemas.EVENTS),
    "stage_campaigns": ("raw_campaigns", schemas.CAMPAIGNS),
    "stage_accounts": ("raw_accounts", schemas.ACCOUNTS),
    "stage_ad_spend": ("raw_ad_spend", schemas.AD_SPEND),
}


def publish_persistent_views(
    spark: SparkSession,
    sources: str,
    staging: str = "staging",
    models: Iterable[str] = MODELS,
) -> None:
    """Create persistent views in the ``staging`` schema over raw tables in the ``sources`` schema.

    The views are not materialized, so any session using the catalog sees the current source data.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {staging}")
    for name in models:
        table, schema = f"{sources}.{MODELS[name][0]}", MODELS[name][1]
        columns = ", ".join(strict_casts(spark.table(table), schema))
        has_ids = " AND ".join(
            f"{key} IS NOT NULL" for key in schemas.id_columns(schema)
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {staging}.{name} AS"
            f" SELECT {columns} FROM {table} WHERE {has_ids}"
        )


class Staging:
    """Provides the staging models for a set of sources."""

    def __init__(self, sources: Sources):
        self.sources = sources

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Staging":
        """Create an instance backed by a directory of Parquet sources."""
        return cls(Sources.in_folder(spark, data_dir))

    def model(self, name: str) -> DataFrame:
        """Return the staging model with the given name."""
        source, schema = MODELS[name]
        return stage(self.sources.table(source), schema)

    def publish(self, name: str) -> DataFrame:
        """Register a staging model as a temp view of the same name, and return it."""
        model = self.model(name)
        model.createOrReplaceTempView(name)
        return model

    @property
    def events(self) -> DataFrame:
        return self.model("stage_events")

    @property
    def campaigns(self) -> DataFrame:
        return self.model("stage_campaigns")

    @property
    def accounts(self) -> DataFrame:
        return self.model("stage_accounts")

    @property
    def ad_spend(self) -> DataFrame:
        return self.model("stage_ad_spend")
