"""Example dataset for a run date of 2026-03-31, with results that are easy to verify by hand."""

from datetime import date

from pyspark.sql import SparkSession

from funnelmart import schemas
from funnelmart.sources import Sources
from tests.support.rows import accounts, campaigns, make_df

RUN_DATE = date(2026, 3, 31)

EVENTS = [
    ("e01", "k1", "c1", "2025-11-10", "impression", "a1", None),
    (
        "e02",
        "k1",
        "c1",
        "2025-12-30",
        "meeting_booked",
        "a1",
        1000,
    ),  # 91 days before the run
    (
        "e03",
        "k1",
        "c1",
        "2025-12-31",
        "meeting_booked",
        "a1",
        400,
    ),  # 90 days before the run
    ("e04", "k2", "c1", "2026-01-15", "meeting_booked", "a1", 100),
    (
        "e05",
        "k3",
        "c1",
        "2026-03-05",
        "form_fill",
        "a1",
        300,
    ),  # follows a month with no events
    ("e06", "k4", "c1", "2026-03-06", "form_fill", "a2", 200),  # ties for third place
    (
        "e07",
        "k5",
        "c1",
        "2026-03-07",
        "meeting_booked",
        "a2",
        200,
    ),  # ties for third place
    ("e08", "k9", "c2", "2026-02-01", "meeting_booked", "a3", 50),  # unknown campaign
    ("e09", "k6", "c2", "2026-02-02", "meeting_booked", "a9", 70),  # unknown account
    (
        "e10",
        "k6",
        "c2",
        "2026-03-01",
        "click",
        "a4",
        None,
    ),  # an account without revenue
    (
        "e11",
        "k2",
        "c2",
        "2026-03-02",
        "meeting_booked",
        "a2",
        10,
    ),  # cross-tenant reference
    ("e12", "k1", "c1", "2026-03-03", "form_fill", None, 9999),  # dropped by staging
]

CAMPAIGNS = [
    dict(campaign_id="k1", client_id="c1", channel="linkedin", budget=900),
    dict(campaign_id="k2", client_id="c1", channel="linkedin", budget=300),
    dict(campaign_id="k3", client_id="c1", channel="google", budget=500),
    dict(campaign_id="k4", client_id="c1", channel="email", budget=100),
    dict(campaign_id="k5", client_id="c1", channel="display", budget=0),
    dict(campaign_id="k6", client_id="c2", channel="linkedin", budget=1000),
]

ACCOUNTS = [
    dict(account_id="a1", client_id="c1"),
    dict(account_id="a2", client_id="c1"),
    dict(account_id="a3", client_id="c2"),
    dict(account_id="a4", client_id="c2"),
]


def make_example_sources(spark: SparkSession, events: list[tuple] = EVENTS) -> Sources:
    """Build `Sources` from the example dataset, optionally overriding its events."""
    return Sources.of(
        raw_events=make_df(spark, schemas.EVENTS, events),
        raw_campaigns=campaigns(spark, *CAMPAIGNS),
        raw_accounts=accounts(spark, *ACCOUNTS),
    )
