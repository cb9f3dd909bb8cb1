"""Predictive models trained with Spark ML.

To prevent data leakage, each model takes a cutoff and drops events on or after it before building
any features or labels. Predictions can then be evaluated against the holdout period.
"""
