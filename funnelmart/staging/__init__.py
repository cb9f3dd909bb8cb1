"""Typed staging views that all marts read from."""

from funnelmart.staging.models import (
    Staging,
    stage_accounts,
    stage_ad_spend,
    stage_arrivals,
    stage_campaigns,
    stage_events,
    stage_exports,
)

__all__ = [
    "Staging",
    "stage_accounts",
    "stage_ad_spend",
    "stage_arrivals",
    "stage_campaigns",
    "stage_events",
    "stage_exports",
]
