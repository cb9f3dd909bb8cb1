"""Incremental table updates that avoid a full refresh."""
