"""Meeting propensity and event volume forecasts for recently engaged accounts.

Both models train on historical month-start account snapshots whose labels were fully observed by
the cutoff, then score the snapshot taken at the cutoff.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    dayofmonth,
    exp,
    greatest,
    last_day,
    least,
    lit,
    log,
    log1p,
)

from funnelmart.domain import ACCOUNT_KEY
from funnelmart.learning.fitting import Features, fit_linear, fit_logistic
from funnelmart.learning.snapshots import account_snapshots, past_month_starts
from funnelmart.scratch import temporary_copy, written

# Annual event count at which an account's steady and bursty features are weighted equally.
STEADY_VOLUME = 1000


def meeting_propensity(
    events: DataFrame,
    accounts: DataFrame,
    campaigns: DataFrame,
    cutoff: date,
    quarters: int = 4,
) -> DataFrame:
    """Predict the probability of booking within a quarter for accounts active in the last year."""
    snapshot_dates = past_month_starts(cutoff, quarters, every=3)
    with temporary_copy(
        account_snapshots(events, accounts, campaigns, snapshot_dates, 3)
    ) as snapshots:
        return written(_predict_booking_probability(snapshots, cutoff), "propensity")


def _predict_booking_probability(snapshots: DataFrame, cutoff: date) -> DataFrame:
    count_columns = (
        *("events_1m", "events_3m", "events_12m", "events_ever"),
        *("clicks_ever", "forms_ever", "meetings_ever"),
        *("active_months", "months_known", "days_silent"),
        *("campaigns_ahead", "campaigns_lately"),
    )
    features = Features(
        {
            **{name: log1p(name) for name in count_columns},
            "size": log("employee_count"),
            "size_known": col("employee_count") > 0,
        },
        categorical=["industry"],
    )
    predict = fit_logistic(
        snapshots.filter(col("as_of") < cutoff),
        features,
        col("next_meetings") > 0,
        penalty=0.003,
        fallback=1 - exp(-3 * col("meetings_ever") / col("months_known")),
    )
    scored = predict(snapshots.filter(col("as_of") == cutoff))
    return scored.select(*ACCOUNT_KEY, col("prediction").alias("score"))


def engagement_forecast(
    events: DataFrame,
    accounts: DataFrame,
    campaigns: DataFrame,
    cutoff: date,
    months: int = 12,
) -> DataFrame:
    """Forecast the cutoff month's event count for each account active in the last year.

    The forecast is a learned combination of the account's daily rates over four lookback windows.
    Small bursty accounts and large steady ones get separate coefficients, so that neither group
    biases the other's fit.
    """
    snapshot_dates = past_month_starts(cutoff, months)
    with temporary_copy(
        account_snapshots(events, accounts, campaigns, snapshot_dates, 1)
    ) as snapshots:
        return written(_predict_event_counts(snapshots, cutoff), "forecast")


def _predict_event_counts(snapshots: DataFrame, cutoff: date) -> DataFrame:
    days_in_month = dayofmonth(last_day("as_of"))
    rates = {
        f"rate_{n}m": col(f"events_{n}m") * days_in_month / _days_observed(n)
        for n in (1, 3, 12)
    }
    steady_weight = col("events_12m") / (col("events_12m") + STEADY_VOLUME)
    campaign_growth = log1p("campaigns_ahead") - log1p("campaigns_lately")
    bursty_features = {
        **rates,
        "rate_7d": col("events_7d") * days_in_month / 7,
        "regularity": rates["rate_12m"] * col("active_months") / 12,
        "outlook": rates["rate_12m"] * campaign_growth,
    }
    features = Features(
        {
            **{
                f"bursty_{name}": (1 - steady_weight) * value
                for name, value in bursty_features.items()
            },
            **{
                f"steady_{name}": steady_weight * rates[name]
                for name in ("rate_1m", "rate_3m")
            },
        }
    )
    predict = fit_linear(
        snapshots.filter(col("as_of") < cutoff),
        features,
        col("next_events"),
        penalty=1e-3,
        fallback=rates["rate_3m"],
        # Count variance grows with the mean, so downweight high-volume accounts.
        weight=1 / (1 + rates["rate_12m"]),
    )
    return predict(snapshots.filter(col("as_of") == cutoff)).select(
        *ACCOUNT_KEY,
        col("events_1m").alias("last_month_events"),
        greatest("prediction", lit(0.0)).alias("predicted_events"),
    )


def _days_observed(months: int) -> Column:
    """Count days in the trailing ``months``, excluding any before the account's first active month."""
    return datediff("as_of", add_months("as_of", -least("months_known", lit(months))))
