"""Approximate aggregates from bounded-size sketches, built map-side and then merged."""
