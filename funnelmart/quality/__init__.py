"""Data-quality checks over sources, staging and marts."""
