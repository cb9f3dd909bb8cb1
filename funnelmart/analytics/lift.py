"""Campaign lift: incremental meetings estimated from observational data."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    last_day,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from funnelmart.domain import ACCOUNT_KEY, CAMPAIGN_KEY, HISTORY_START
from funnelmart.functions.dates import month_index
from funnelmart.functions.numbers import ratio
from funnelmart.operators import filters
from funnelmart.operators.joins import null_safe_join, lookup
from funnelmart.scratch import temporary_copy, written
from funnelmart.staging.dimensions import get_campaign_plans, get_target_accounts

# Treated and control accounts are matched exactly on these columns.
SEGMENT = ("client_id", "industry", "size_band")


def campaign_lift(
    events: DataFrame,
    campaigns: DataFrame,
    accounts: DataFrame,
    run_date: date,
    history_start: date = HISTORY_START,
) -> DataFrame:
    """Estimate incremental meetings per campaign using difference-in-differences within segments.

    The treatment group is the target accounts reached while the campaign ran. The control group is
    the client's other targets of the same industry and size. Meetings from any campaign are counted
    over the campaign's first ``compared_months`` and a pre-period of equal length. The
    counterfactual, ``expected_meetings``, assumes parallel trends in meetings per account and is
    floored at zero.

    Both periods include only complete months between ``history_start`` and ``run_date``. A campaign
    with no such months, or with no control accounts, is not ``estimable``.

    Control totals are segment totals minus treatment totals, which avoids joining campaigns to
    accounts they did not reach. Accounts in a fully treated segment have no controls and count only
    toward ``reached_accounts``. ``standard_error`` assumes Poisson meeting counts. Exposure is not
    randomized, so lift is overestimated for campaigns that reach accounts whose intent is already
    rising.
    """
    periods = _comparison_periods(campaigns, run_date, history_start)
    with temporary_copy(_targets_with_meetings(events, accounts)) as targets:
        return written(_compute_lift(events, periods, targets), "lift")


def _compute_lift(
    events: DataFrame, periods: DataFrame, targets: DataFrame
) -> DataFrame:
    touches = events.select(*CAMPAIGN_KEY, "account_id", "event_date")
    exposures = (
        lookup(touches, periods, CAMPAIGN_KEY, "inner")
        .filter(col("event_date").between(col("start_date"), col("end_date")))
        .select(*CAMPAIGN_KEY, "account_id", "first_month", "compared_months")
        .distinct()
    )
    treated = (
        exposures.join(targets, list(ACCOUNT_KEY))
        .groupBy(*SEGMENT, "campaign_id", "first_month", "compared_months")
        .agg(
            count("*").alias("reached"),
            F.sum(_meetings_in_period(0)).alias("during"),
            F.sum(_meetings_in_period(-1)).alias("before"),
        )
    )
    segment_stats = null_safe_join(
        treated, _segment_totals(targets), SEGMENT
    ).withColumns(
        {
            "others": col("targets") - col("reached"),
            "others_during": _meetings_in_period(0) - col("during"),
            "others_before": _meetings_in_period(-1) - col("before"),
        }
    )

    def sum_matched(value: Column) -> Column:
        return F.sum(when((col("others") > 0) & (col("compared_months") > 0), value))

    weight = ratio("reached", "others")
    during, before = col("during"), col("before")
    counterfactual = before + weight * (col("others_during") - col("others_before"))
    variance = (
        during + before + weight**2 * (col("others_during") + col("others_before"))
    )
    is_estimable = sum_matched(during).isNotNull()
    expected_meetings = when(
        is_estimable, greatest(sum_matched(counterfactual), lit(0.0))
    )
    return segment_stats.groupBy(*CAMPAIGN_KEY, "compared_months").agg(
        is_estimable.alias("estimable"),
        F.sum("reached").alias("reached_accounts"),
        coalesce(sum_matched(col("reached")), lit(0)).alias("matched_accounts"),
        F.sum("others").alias("control_accounts"),
        sum_matched(during).alias("meetings"),
        expected_meetings.alias("expected_meetings"),
        (sum_matched(during) - expected_meetings).alias("extra_meetings"),
        sqrt(sum_matched(variance)).alias("standard_error"),
    )


def _comparison_periods(
    campaigns: DataFrame, run_date: date, history_start: date
) -> DataFrame:
    """Return each campaign's comparison window, capping its end date at the end of the window."""
    observed_start = month_index(lit(history_start - timedelta(days=1))) + 1
    observed_end_exclusive = month_index(lit(run_date + timedelta(days=1)))
    first_month = month_index("start_date")
    active_months = (
        least(month_index("end_date") + 1, observed_end_exclusive) - first_month
    )
    num_months = greatest(least(active_months, first_month - observed_start), lit(0))
    window_end = when(
        num_months > 0, last_day(add_months("start_date", num_months - 1))
    )
    plans = get_campaign_plans(campaigns, CAMPAIGN_KEY).dropna(
        subset=["start_date", "end_date"]
    )
    return plans.select(
        *CAMPAIGN_KEY,
        "start_date",
        least("end_date", lit(run_date), window_end).alias("end_date"),
        first_month.alias("first_month"),
        num_months.alias("compared_months"),
    )


def _targets_with_meetings(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each target account with its segment and monthly meeting counts."""
    monthly_counts = (
        filters.filter_dated(filters.meetings(events))
        .groupBy(*ACCOUNT_KEY, month_index("event_date").alias("month"))
        .agg(count("*").alias("meetings"))
    )
    targets = get_target_accounts(accounts).select(*SEGMENT, "account_id")
    return targets.join(
        _collect_by_month(monthly_counts, ACCOUNT_KEY), list(ACCOUNT_KEY), "left"
    )


def _segment_totals(targets: DataFrame) -> DataFrame:
    """Return the target account count and monthly meeting counts for each segment."""
    monthly_counts = (
        targets.select(*SEGMENT, inline("by_month"))
        .groupBy(*SEGMENT, "month")
        .agg(F.sum("meetings").alias("meetings"))
    )
    sizes = targets.groupBy(*SEGMENT).agg(count("*").alias("targets"))
    return null_safe_join(
        sizes, _collect_by_month(monthly_counts, SEGMENT), SEGMENT, "left"
    )


def _collect_by_month(monthly_counts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    entries = collect_list(struct("month", "meetings"))
    return monthly_counts.groupBy(*keys).agg(entries.alias("by_month"))


def _meetings_in_period(offset: int) -> Column:
    """Sum the meetings in the comparison window, shifted by ``offset`` window lengths."""
    num_months = col("compared_months")
    start = col("first_month") + num_months * offset
    entries = F.filter(
        "by_month", lambda entry: entry.month.between(start, start + num_months - 1)
    )
    total = aggregate(
        entries, lit(0).cast("long"), lambda acc, entry: acc + entry.meetings
    )
    return coalesce(total, lit(0))
