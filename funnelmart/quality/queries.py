"""Checks and audits over a directory of Parquet sources. An empty result means no violations."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from funnelmart.domain import REPORTING_DATE
from funnelmart.marts.campaigns import efficient_campaigns
from funnelmart.plans.refresh import MARTS, Parameters, refresh_marts
from funnelmart.quality import audits, findings
from funnelmart.quality.checks import (
    Check,
    ModelResolver,
    RowRule,
    group_by_model,
    run_checks,
)
from funnelmart.quality.suite import DECLARED_CHECKS, make_model_resolver
from funnelmart.schemas import MONEY
from funnelmart.sinks.warehouse import Warehouse
from funnelmart.sources.catalog import Sources
from funnelmart.staging.models import Staging


def check_selected_model(
    spark: SparkSession,
    data_dir: str,
    model: str = "stage_events",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the declared checks for one source, staging model or mart and return failure counts."""
    report = run_checks(
        _build_model_resolver(spark, data_dir, [model], warehouse),
        DECLARED_CHECKS,
        only=[model],
    )
    return report.rows.drop("model_rows")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows with a null in a required column."""
    violations_df = findings.find_rule_violations(
        _build_model_resolver(spark, data_dir), _get_input_checks("not_null")
    )
    return violations_df.select("model", "column_name", "row_id", "client_id")


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows with negative revenue, budget or employee count."""
    violations_df = findings.find_rule_violations(
        _build_model_resolver(spark, data_dir), _get_input_checks("non_negative")
    )
    amount = col("bad_value").cast(MONEY)
    return violations_df.select("model", "column_name", "row_id", "client_id", amount)


def check_custom(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[RowRule] = findings.BUSINESS_RULES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return rows that violate ``rules``, by default the revenue and campaign date rules."""
    violations_df = findings.find_rule_violations(
        _build_model_resolver(spark, data_dir, group_by_model(rules), warehouse), rules
    )
    return violations_df.select("model", "rule_name", "row_id", "client_id")


def check_mart_rows(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[RowRule] = findings.MART_RULES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return stored mart rows with a negative amount, or with a rank but no revenue."""
    violations_df = findings.find_rule_violations(
        _build_model_resolver(spark, data_dir, group_by_model(rules), warehouse), rules
    )
    amount = col("bad_value").try_cast("double")
    return violations_df.select(
        "model", "rule_name", "column_name", "client_id", "row_id", amount
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate event, campaign and account ids in the staging models."""
    return findings.find_duplicate_ids(_build_model_resolver(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unknown channels and event types in the sources and staging models."""
    return findings.find_rejected_values(
        _build_model_resolver(spark, data_dir), _get_input_checks("accepted_values")
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned campaign and account ids referenced by events or spend."""
    return findings.find_missing_parents(_build_model_resolver(spark, data_dir))


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys that violate the grain of the efficiency mart or of daily spend."""
    staging = Staging.in_folder(spark, data_dir)
    efficiency_mart = efficient_campaigns(staging.events, staging.campaigns)
    return findings.find_duplicate_pairs(
        efficiency_mart, "efficient_campaigns", "client_id", "campaign_id"
    ).unionByName(
        findings.find_duplicate_pairs(
            staging.ad_spend, "stage_ad_spend", "campaign_id", "spend_date"
        )
    )


def check_tenant_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize events that reference another client's campaign or account."""
    staging = Staging.in_folder(spark, data_dir)
    return audits.find_cross_tenant_references(
        staging.events, staging.campaigns, staging.accounts
    )


def check_campaign_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaigns with events or spend outside their date range."""
    staging = Staging.in_folder(spark, data_dir)
    return audits.find_out_of_period_activity(
        staging.events, staging.campaigns, staging.ad_spend
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each client's dropped, unmatched and duplicated revenue from source to channel join."""
    staging = Staging.in_folder(spark, data_dir)
    return audits.reconcile_revenue(
        staging.sources.table("raw_events"), staging.campaigns
    )


def _build_model_resolver(
    spark: SparkSession,
    data_dir: str,
    model_names: Iterable[str] = (),
    warehouse: Warehouse | None = None,
) -> ModelResolver:
    """Return a resolver that reads marts from the warehouse.

    If no warehouse is given, the marts in ``model_names`` are first built in a scratch warehouse.
    """
    sources = Sources.in_folder(spark, data_dir)
    marts = MARTS.keys() & set(model_names)
    if marts and warehouse is None:
        warehouse = Warehouse.scratch(spark)
        refresh_marts(sources, warehouse, Parameters(run_date=REPORTING_DATE), marts)
    return make_model_resolver(sources, warehouse)


def _get_input_checks(check_name: str) -> list[Check]:
    """Return the declared checks with this name on sources and staging models, excluding marts."""
    return [
        check
        for check in DECLARED_CHECKS
        if check.name == check_name and check.model.startswith(("raw_", "stage_"))
    ]
