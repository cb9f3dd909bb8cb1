"""Engagement segmentation by clustering accounts across all clients."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, lit, log1p

from funnelmart.domain import ACCOUNT_KEY
from funnelmart.functions.events import FUNNEL_COUNTS, funnel_counts
from funnelmart.learning.fitting import Features
from funnelmart.scratch import cached, checkpointed
from funnelmart.threads import run_concurrently


def account_segments(events: DataFrame, k: int = 5, n_init: int = 4) -> DataFrame:
    """Return each account's funnel counts and ``segment``, using k-means on ln(1 + count).

    Most accounts share the same few small counts, so the model is fitted on the distinct points,
    weighted by account count. The best of ``n_init`` initializations is kept. With ``k`` or fewer
    distinct points, each becomes its own segment.
    """
    accounts = checkpointed(events.groupBy(*ACCOUNT_KEY).agg(*funnel_counts()))
    features = Features({name: log1p(name) for name in FUNNEL_COUNTS})
    distinct_points = checkpointed(accounts.groupBy(*FUNNEL_COUNTS).count())

    point = array(*FUNNEL_COUNTS)
    sample_points = sorted(row[0] for row in distinct_points.select(point).take(k + 1))
    if len(sample_points) <= k:
        segment_id = (
            array_position(lit(sample_points).cast("array<array<bigint>>"), point) - 1
        )
        return accounts.withColumn("segment", segment_id.cast("int"))

    with cached(features.add_to(distinct_points)) as training_data:

        def fit_kmeans(seed: int) -> KMeansModel:
            kmeans = KMeans(k=k, seed=seed, weightCol="count", predictionCol="segment")
            return kmeans.setMaxIter(100).setTol(5e-3).fit(training_data)

        best_model = min(
            run_concurrently(events.sparkSession, fit_kmeans, range(n_init)).values(),
            key=_model_selection_key,
        )
    return best_model.transform(features.add_to(accounts)).drop("features")


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    """Return a sort key: the number of empty clusters, then the sum of squared distances."""
    return model.summary.clusterSizes.count(0), model.summary.trainingCost
