"""K-means segmentation, an alternative to rule-based segments."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, lit, stddev_pop, struct

from traitmill.concurrency import run_concurrently
from traitmill.models.logistic import log_scale_sql
from traitmill.sources.scratch import Scratch, materialize


def cluster_entities(
    features: DataFrame,
    id_column: str,
    feature_cols: Sequence[str],
    clusters: int,
    n_init: int = 3,
) -> DataFrame:
    """Return each entity's ``cluster_no`` and its ``centre_distance`` from the cluster centroid.

    Features are log-scaled and standardised so that counts and amounts carry equal weight. Many entities, especially
    inactive ones, have identical features, so the model is fitted on deduplicated points weighted by frequency.
    """
    axes = [f"axis_{index}" for index in range(len(feature_cols))]
    log_exprs = [
        f"{log_scale_sql(name)} AS {axis}"
        for name, axis in zip(feature_cols, axes, strict=True)
    ]
    points = _standardise(materialize(features.selectExpr(id_column, *log_exprs)), axes)
    vector = array_to_vector(array(*axes))

    with Scratch(features.sparkSession) as scratch:
        distinct_points = scratch.materialize(points.groupBy(axes).count())
        if distinct_points.count() > 1:
            model = _fit_best_kmeans(
                distinct_points.withColumn("features", vector), clusters, n_init
            )
            clustered_df = model.transform(points.withColumn("features", vector))
        else:
            clustered_df = points.withColumn("cluster_no", lit(0))

    # One row per cluster, so the broadcast size is bounded by ``clusters``.
    centroids = broadcast(
        clustered_df.groupBy("cluster_no").agg(
            *[avg(axis).alias(f"{axis}_mean") for axis in axes]
        )
    )
    distance = f"sqrt({' + '.join(f'pow({axis} - {axis}_mean, 2)' for axis in axes)}) AS centre_distance"
    return clustered_df.join(centroids, "cluster_no").selectExpr(
        id_column, "cluster_no", distance
    )


def _fit_best_kmeans(
    weighted_points: DataFrame, clusters: int, n_init: int
) -> KMeansModel:
    """Return the lowest-cost model of ``n_init`` random initialisations, as one run can waste clusters on outliers."""

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=clusters,
            seed=seed,
            weightCol="count",
            predictionCol="cluster_no",
            maxIter=100,
            tol=5e-3,
        )
        return kmeans.fit(weighted_points)

    models = run_concurrently(
        weighted_points.sparkSession, *[partial(fit, seed) for seed in range(n_init)]
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def _standardise(points: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Scale each axis to zero mean and unit variance. Constant axes are set to 0."""
    stats = points.select(
        [struct(avg(axis), stddev_pop(axis)) for axis in axes]
    ).first()
    scaled_cols = {
        axis: (col(axis) - mean) / stddev if stddev else lit(0.0)
        for axis, (mean, stddev) in zip(axes, stats, strict=True)
    }
    return points.withColumns(scaled_cols)
