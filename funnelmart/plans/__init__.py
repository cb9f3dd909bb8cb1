"""End-to-end pipelines, from sources to published and validated marts."""

from funnelmart.plans.offboarding import offboard_client
from funnelmart.plans.refresh import Parameters, refresh_marts
from funnelmart.plans.workflow import check_warehouse, load_build_and_check

__all__ = [
    "Parameters",
    "check_warehouse",
    "load_build_and_check",
    "offboard_client",
    "refresh_marts",
]
