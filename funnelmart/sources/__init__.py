"""Readers for raw tables, incoming CSV files and agency spend exports."""

from funnelmart.sources.catalog import Sources

__all__ = ["Sources"]
