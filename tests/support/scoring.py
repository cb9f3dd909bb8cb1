"""Evaluation metrics for estimates and predictions, computed independently of Spark."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from funnelmart.staging.sql import WITH_STAGING
from tests.support.compare import connect_duckdb


def query_staging(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query with the staging models available as CTEs."""
    return (
        connect_duckdb(data_dir)
        .sql(f"{WITH_STAGING} {sql}")
        .to_arrow_table()
        .to_pandas()
    )


def join_ground_truth(result_df: DataFrame, ground_truth: pd.DataFrame) -> pd.DataFrame:
    """Join a result to the ground truth on all shared columns, asserting a full one-to-one match."""
    actual = result_df.toArrow().to_pandas()
    joined = actual.merge(ground_truth, validate="one_to_one")
    assert len(actual) == len(ground_truth) == len(joined), (
        len(actual),
        len(ground_truth),
        len(joined),
    )
    return joined


def rmse(predicted, actual) -> float:
    """Return the root mean squared error."""
    return float(np.sqrt(np.mean((predicted - actual) ** 2)))


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative, with ties counting half."""
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each point to each centroid."""
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def best_clustering_cost(points: np.ndarray, k: int, num_restarts: int = 30) -> float:
    """Return the lowest within-cluster sum of squares across random restarts of k-means."""
    unique_points, weights = np.unique(points, axis=0, return_counts=True)
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = unique_points[rng.choice(len(unique_points), k, replace=False)]
        for _ in range(60):
            assignments = squared_distances(unique_points, centroids).argmin(axis=1)
            for cluster in np.unique(assignments):
                mask = assignments == cluster
                centroids[cluster] = np.average(
                    unique_points[mask], axis=0, weights=weights[mask]
                )
        costs.append(squared_distances(unique_points, centroids).min(axis=1) @ weights)
    return min(costs)
