"""Detailed violation reports for diagnosing and fixing data-quality issues in any model."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from funnelmart.domain import CONVERSIONS
from funnelmart.operators.unions import with_labels, union_all
from funnelmart.quality import violations
from funnelmart.quality.checks import (
    Check,
    ModelResolver,
    RowRule,
    group_by_model,
    non_negative,
)

# The row id column of each staging model.
ROW_ID_COLUMNS = {
    "stage_events": "event_id",
    "stage_campaigns": "campaign_id",
    "stage_accounts": "account_id",
}

# The default id column for reporting each model's violating rows.
REPORT_ID_COLUMNS = ROW_ID_COLUMNS | {
    "stage_ad_spend": "campaign_id",
    "raw_events": "event_id",
    "raw_campaigns": "campaign_id",
    "raw_accounts": "account_id",
    "raw_ad_spend": "campaign_id",
    "top_channels_per_client": "channel",
    "account_engagement_trend": "account_id",
    "account_engagement_trend_no_incremental": "account_id",
    "efficient_campaigns": "campaign_id",
    "top_accounts": "account_id",
    "budget_vs_actual": "campaign_id",
}

# Each entry is (model, foreign key column, parent model, amount column to sum for orphaned rows).
FOREIGN_KEYS = (
    ("stage_events", "campaign_id", "stage_campaigns", "revenue_influenced"),
    ("stage_events", "account_id", "stage_accounts", "revenue_influenced"),
    ("stage_ad_spend", "campaign_id", "stage_campaigns", "actual_spend"),
)

BUSINESS_RULES = (
    RowRule(
        "stage_events",
        ("event_type", "revenue_influenced"),
        "revenue_without_conversion",
        lambda event_type, revenue: ~event_type.isin(*CONVERSIONS)
        & revenue.isNotNull(),
    ),
    RowRule(
        "stage_events",
        ("event_type", "revenue_influenced"),
        "conversion_without_revenue",
        lambda event_type, revenue: event_type.isin(*CONVERSIONS) & revenue.isNull(),
    ),
    RowRule(
        "stage_campaigns",
        ("start_date", "end_date"),
        "end_before_start",
        lambda start, end: end < start,
    ),
)

MART_RULES = (
    *non_negative(
        "efficient_campaigns",
        "budget",
        "meetings_booked",
        "cost_per_meeting",
        "avg_cost_per_meeting_for_channel",
    ),
    *non_negative("top_channels_per_client", "total_revenue_influenced"),
    *(
        RowRule(
            mart,
            ("total_revenue_influenced",),
            "ranked_without_revenue",
            lambda revenue: revenue.isNull() | (revenue == 0),
        )
        for mart in ("top_channels_per_client", "top_accounts")
    ),
)


def find_rule_violations(
    resolve_model: ModelResolver, rules: Sequence[RowRule]
) -> DataFrame:
    """Return one row per input row and violated rule, scanning each model once.

    ``bad_value`` is the rule's first column cast to string. ``row_id`` and ``client_id`` are null
    if the model has no such column. Use ``RowRule.violations`` to get the full violating rows.
    """
    results = []
    for model, model_rules in group_by_model(rules).items():
        invalid_df = resolve_model(model).filter(_violates_any(model_rules))
        violation_structs = array(
            *(
                when(rule.condition(), _build_violation_struct(rule, invalid_df))
                for rule in model_rules
            )
        )
        client_id = _string_column_or_null(invalid_df, "client_id").alias("client_id")
        violations_df = invalid_df.select(
            inline(array_compact(violation_structs)), client_id
        )
        results.append(with_labels(violations_df, model=model))
    return union_all(results)


def find_duplicate_ids(resolve_model: ModelResolver) -> DataFrame:
    """Find duplicate ids in the staging models. ``n_versions`` is 1 for exact duplicate rows."""
    results = []
    for model, id_column in ROW_ID_COLUMNS.items():
        df = resolve_model(model)
        versions = df.groupBy(*df.columns).agg(count("*").alias("copies"))
        id_counts = versions.groupBy(col(id_column).alias("id_value")).agg(
            F.sum("copies").alias("n_records"), count("*").alias("n_versions")
        )
        results.append(with_labels(id_counts.filter(col("n_records") > 1), model=model))
    return union_all(results)


def find_rejected_values(
    resolve_model: ModelResolver, checks: Sequence[Check]
) -> DataFrame:
    """Return the values rejected by ``accepted_values`` checks, with their row counts."""
    return union_all(
        with_labels(
            check.violations(resolve_model).select(
                col(*check.columns).cast("string").alias("bad_value"), "n_records"
            ),
            model=check.model,
            column_name=check.columns[0],
        )
        for check in checks
    )


def find_missing_parents(resolve_model: ModelResolver) -> DataFrame:
    """Return orphaned campaign and account ids, with the total revenue or spend for each."""
    return union_all(
        with_labels(
            violations.find_orphaned_values(
                resolve_model(model),
                column,
                resolve_model(parent),
                column,
                F.sum(amount_column).alias("amount"),
            ).withColumnRenamed(column, "missing_id"),
            model=model,
            column_name=column,
        )
        for model, column, parent, amount_column in FOREIGN_KEYS
    )


def find_duplicate_pairs(
    df: DataFrame, model: str, first_column: str, second_column: str
) -> DataFrame:
    """Return the duplicate key pairs that violate a model's two-column grain, cast to strings."""
    duplicate_pairs = violations.find_duplicate_combinations(
        df, [first_column, second_column]
    ).select(
        col(first_column).cast("string").alias("first_value"),
        col(second_column).cast("string").alias("second_value"),
        "n_records",
    )
    return with_labels(duplicate_pairs, model=model)


def _string_column_or_null(df: DataFrame, column: str | None) -> Column:
    return (col(column) if column in df.columns else lit(None)).cast("string")


def _build_violation_struct(rule: RowRule, df: DataFrame) -> Column:
    default_id = _string_column_or_null(df, REPORT_ID_COLUMNS.get(rule.model))
    row_id = col(rule.row_id) if rule.row_id else default_id
    return struct(
        lit(",".join(rule.columns)).alias("column_name"),
        lit(rule.name).alias("rule_name"),
        col(rule.columns[0]).cast("string").alias("bad_value"),
        row_id.cast("string").alias("row_id"),
    )


def _violates_any(rules: Sequence[RowRule]) -> Column:
    return reduce(or_, (rule.condition() for rule in rules))
