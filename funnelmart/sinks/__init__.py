"""Restartable writes to plain Parquet tables."""

from funnelmart.sinks.table import Layout, Table
from funnelmart.sinks.warehouse import Warehouse

__all__ = ["Layout", "Table", "Warehouse"]
