"""Cluster demand patterns so that similar locations can share a restocking schedule."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit

from stockcurves.workspace import checkpointed, materialize


@dataclass(frozen=True)
class ShapeClusters:
    """Each location's ``cluster`` and ``distance``, and each cluster's ``mean_shape`` centroid."""

    locations: DataFrame
    means: DataFrame


def cluster_shapes(
    shapes: DataFrame, centroids_path: str | None = None, k: int = 5, seed: int = 0
) -> ShapeClusters:
    """Cluster ``location_shapes`` rows with k-means and write the centroids to ``centroids_path``.

    Centroids are recomputed from the final assignments, so distances are exact even if the fit
    did not converge.
    """
    shapes = checkpointed(shapes).withColumn("features", array_to_vector(col("shape")))
    if shapes.isEmpty():
        assignments = shapes.withColumn("cluster", lit(0))
    else:
        # The block solver, which Spark would choose, fails on fewer distinct shapes than clusters.
        k_means = KMeans(
            k=k, seed=seed, maxIter=50, solver="row", predictionCol="cluster"
        )
        assignments = k_means.fit(shapes).transform(shapes)
    mean_shape = vector_to_array(Summarizer.mean(col("features")))
    centroids = materialize(
        assignments.groupBy("cluster").agg(
            count("*").alias("locations"), mean_shape.alias("mean_shape")
        ),
        centroids_path,
    )
    squared_diffs = (
        "zip_with(shape, mean_shape, (own, mean) -> (own - mean) * (own - mean))"
    )
    locations = assignments.join(broadcast(centroids), "cluster").selectExpr(
        "location",
        "weeks",
        "cluster",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
    )
    return ShapeClusters(locations, centroids)
