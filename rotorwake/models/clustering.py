"""K-means clustering with restarts and degenerate-input handling for unattended jobs."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwake.functions.readings import total

_SEEDS = range(1, 6)
# Accept a fit once the within-cluster variance is at most this fraction of the total variance.
_MAX_UNEXPLAINED_VARIANCE_RATIO = 0.55


def _evaluate_clustering(model: KMeansModel) -> tuple[int, float]:
    """Return the number of empty clusters and the within-cluster sum of squares."""
    return (
        model.getK() - sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )


def fit_clusters(
    rows: DataFrame, features: Sequence[Column], k: int, tolerance: float = 0.005
) -> tuple[DataFrame, list[list[float]]]:
    """Fit k-means and return `rows` with a `cluster` column, along with the centroids.

    A poor initialisation can leave a cluster empty or converge to a bad local optimum. In that case,
    retry with other seeds and keep the best fit. `rows` is read several times, so materialise it first.
    """
    row_count, total_variance = rows.agg(
        F.count("*"), total(map(F.var_pop, features))
    ).first()
    if not row_count:
        return rows.withColumn("cluster", F.lit(0)), []
    vectors_df = rows.withColumn("features", array_to_vector(F.array(*features)))
    # The default block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=k, maxIter=100, tol=tolerance, solver="row", predictionCol="cluster"
    )
    fits = []
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).fit(vectors_df)
        empty_clusters, cost = _evaluate_clustering(model)
        fits.append((empty_clusters, cost, seed, model))
        if (
            not empty_clusters
            and cost <= _MAX_UNEXPLAINED_VARIANCE_RATIO * row_count * total_variance
        ):
            break
    best_model = min(fits)[-1]
    return best_model.transform(vectors_df).drop("features"), [
        centroid.tolist() for centroid in best_model.clusterCenters()
    ]
