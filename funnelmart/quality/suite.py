"""The data-quality checks that every build must pass."""

from pyspark.sql import DataFrame

from funnelmart.domain import CHANNELS, FUNNEL
from funnelmart.quality.checks import (
    Check,
    ModelResolver,
    accepted_values,
    non_negative,
    not_null,
    relationship,
    unique,
    unique_combination,
)
from funnelmart.sinks.warehouse import MART, Warehouse
from funnelmart.sources.catalog import Sources
from funnelmart.staging.models import MODELS, Staging

_EFFICIENCY = "efficient_campaigns"
_RANKING = "top_channels_per_client"
_COST_COLUMNS = (
    "budget",
    "meetings_booked",
    "cost_per_meeting",
    "avg_cost_per_meeting_for_channel",
)

DECLARED_CHECKS: tuple[Check, ...] = (
    accepted_values("raw_campaigns", "channel", CHANNELS),
    accepted_values("raw_events", "event_type", FUNNEL),
    *not_null(
        "stage_events",
        "event_id",
        "campaign_id",
        "client_id",
        "event_date",
        "event_type",
    ),
    unique("stage_events", "event_id"),
    accepted_values("stage_events", "event_type", FUNNEL),
    *non_negative("stage_events", "revenue_influenced"),
    *not_null("stage_campaigns", "campaign_id", "client_id", "channel"),
    unique("stage_campaigns", "campaign_id"),
    accepted_values("stage_campaigns", "channel", CHANNELS),
    *non_negative("stage_campaigns", "budget"),
    *not_null("stage_accounts", "account_id", "account_name", "client_id"),
    unique("stage_accounts", "account_id"),
    *non_negative("stage_accounts", "employee_count"),
    *not_null(_EFFICIENCY, "client_id", "campaign_id", "channel", *_COST_COLUMNS),
    unique(_EFFICIENCY, "campaign_id"),
    unique_combination(_EFFICIENCY, "client_id", "campaign_id"),
    relationship(_EFFICIENCY, "campaign_id", "stage_campaigns"),
    accepted_values(_EFFICIENCY, "channel", CHANNELS),
    *non_negative(_EFFICIENCY, *_COST_COLUMNS),
    *not_null(
        _RANKING, "client_id", "channel", "total_revenue_influenced", "channel_rank"
    ),
    unique_combination(_RANKING, "client_id", "channel"),
    accepted_values(_RANKING, "channel", CHANNELS),
    accepted_values(_RANKING, "channel_rank", (1, 2, 3)),
    *non_negative(_RANKING, "total_revenue_influenced"),
)


def make_model_resolver(
    sources: Sources, warehouse: Warehouse | None = None
) -> ModelResolver:
    """Return a resolver for raw and staging models in ``sources`` and marts in ``warehouse``."""

    def resolve_model(name: str) -> DataFrame:
        if name in MODELS:
            return Staging(sources).model(name)
        if name.startswith("raw_"):
            return sources.table(name)
        if warehouse is None:
            raise ValueError(
                f"Checking the mart {name} takes the warehouse that stores it."
            )
        return warehouse.table(MART, name).snapshot()

    return resolve_model
