"""Revenue prediction for conversion events."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, log, when

from funnelmart.domain import ACCOUNT_KEY
from funnelmart.functions.events import is_meeting
from funnelmart.functions.numbers import as_double
from funnelmart.learning.fitting import Features, fit_linear
from funnelmart.operators import filters
from funnelmart.operators.joins import null_safe_join, lookup
from funnelmart.scratch import Workspace, workspace, written
from funnelmart.staging.dimensions import get_known_channels, get_target_accounts

# Conversions that share this key have identical features, so they get the same prediction.
CONVERSION_GROUP_KEY = (*ACCOUNT_KEY, "campaign_id", "event_type")

# Shrinkage strength: with this many past deals, an account's or client's history gets 50% weight.
PRIOR_STRENGTH = 2


def estimate_revenue(
    events: DataFrame, accounts: DataFrame, campaigns: DataFrame, cutoff: date
) -> DataFrame:
    """Train on conversions before the cutoff and return the rest with ``predicted_revenue``.

    Deal values are skewed, so the model fits log revenue and predicts a typical value rather than
    the mean. The regression is adjusted by client-level and then account-level random effects.
    These are grouped means of the residuals, so model size does not grow with either cardinality.
    """
    conversions = filters.filter_conversions(filters.filter_dated(events))
    with workspace(events.sparkSession, "deals") as scratch:
        groups = scratch.written(
            _build_conversion_groups(conversions, accounts, campaigns, cutoff)
        )
        estimates = written(_predict_group_revenue(groups, scratch), "deal-values")
    scored = lookup(
        filters.filter_since(conversions, cutoff), estimates, CONVERSION_GROUP_KEY
    )
    return scored.select(*events.columns, "predicted_revenue")


def _predict_group_revenue(groups: DataFrame, scratch: Workspace) -> DataFrame:
    """Return ``predicted_revenue`` for each group with conversions on or after the cutoff."""
    training_data = groups.filter(col("n") > 0)
    features = Features(
        {
            "meeting": is_meeting(),
            "size": log("employee_count"),
            "size_known": col("employee_count") > 0,
        },
        categorical=["channel", "industry"],
    )
    predict = fit_linear(
        training_data, features, col("value"), penalty=0.01, fallback=lit(0.0)
    )
    client_effects, account_effects = _estimate_random_effects(
        predict(training_data), scratch
    )

    scored = null_safe_join(
        predict(groups.filter("occurs_later")), client_effects, ["client_id"], "left"
    )
    scored = null_safe_join(scored, account_effects, ACCOUNT_KEY, "left").fillna(0)
    predicted_revenue = exp(
        col("prediction") + col("client_effect") + col("account_effect")
    )
    return scored.select(
        *CONVERSION_GROUP_KEY, predicted_revenue.alias("predicted_revenue")
    )


def _build_conversion_groups(
    conversions: DataFrame, accounts: DataFrame, campaigns: DataFrame, cutoff: date
) -> DataFrame:
    """Return each conversion group's features and the mean log ``value`` of its ``n`` past deals."""
    is_before_cutoff = col("event_date") < cutoff
    revenue = as_double("revenue_influenced")
    past_log_revenue = when(is_before_cutoff & (revenue > 0), log(revenue))
    groups = conversions.groupBy(*CONVERSION_GROUP_KEY).agg(
        avg(past_log_revenue).alias("value"),
        count(past_log_revenue).alias("n"),
        F.max(~is_before_cutoff).alias("occurs_later"),
    )
    with_channel = null_safe_join(
        groups, get_known_channels(campaigns), ["campaign_id"], "left"
    )
    return null_safe_join(
        with_channel, get_target_accounts(accounts), ACCOUNT_KEY, "left"
    )


def _estimate_random_effects(
    fitted: DataFrame, scratch: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Estimate client effects and nested account effects from the residuals, with shrinkage."""
    mean_residual = F.sum((col("value") - col("prediction")) * col("n")) / F.sum("n")
    shrinkage_weight = F.sum("n") / (F.sum("n") + PRIOR_STRENGTH)
    account_residuals = scratch.written(
        fitted.groupBy(*ACCOUNT_KEY).agg(
            mean_residual.alias("surplus"), shrinkage_weight.alias("trust")
        )
    )
    client_effect = F.sum(col("surplus") * col("trust")) / (
        F.sum("trust") + PRIOR_STRENGTH
    )
    client_effects = account_residuals.groupBy("client_id").agg(
        client_effect.alias("client_effect")
    )
    account_effect = (col("surplus") - col("client_effect")) * col("trust")
    with_client_effect = null_safe_join(
        account_residuals, client_effects, ["client_id"]
    )
    return client_effects, with_client_effect.select(
        *ACCOUNT_KEY, account_effect.alias("account_effect")
    )
