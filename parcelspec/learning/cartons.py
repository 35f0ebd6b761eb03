"""Cluster the warehouse's box sizes into a small set of representative carton sizes."""

from __future__ import annotations

from math import prod

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspec.columns import DIMENSION_COLS
from parcelspec.storage.scratch import stage

# K-means has converged once no centroid moves by more than the precision of the recorded dimensions.
CONVERGENCE_TOLERANCE_INCHES = 0.01
# Effectively unlimited: every iteration reduces the loss, so convergence is guaranteed.
MAX_ITERATIONS = 2**31 - 1


def assign_cartons(boxes_df: DataFrame, num_cartons: int, seed: int = 0) -> DataFrame:
    """Return each distinct size with its box count and nearest carton. Cartons are numbered by ascending volume.

    K-means runs on the distinct sizes weighted by box count, which gives the same loss as running on
    every box with orders of magnitude fewer rows.
    """
    sizes_df = stage(
        boxes_df.groupBy(*DIMENSION_COLS).agg(F.count("*").alias("boxes")), "box-sizes"
    )
    candidates = []
    for carton_no, centroid in enumerate(
        sorted(_fit_centroids(sizes_df, num_cartons, seed), key=prod), start=1
    ):
        distance_sql = " + ".join(
            f"pow({dim} - {inches!r}D, 2)"
            for dim, inches in zip(DIMENSION_COLS, centroid)
        )
        dimensions_sql = ", ".join(
            f"{inches!r}D AS carton_{dim}"
            for dim, inches in zip(DIMENSION_COLS, centroid)
        )
        candidates.append(
            f"struct({distance_sql} AS distance, {carton_no} AS carton_no, {dimensions_sql})"
        )
    nearest_df = sizes_df.selectExpr(
        "*", f"array_min(array({', '.join(candidates)})) AS nearest"
    )
    return nearest_df.select(*sizes_df.columns, "nearest.*").drop("distance")


def _fit_centroids(
    sizes_df: DataFrame, num_cartons: int, seed: int
) -> list[list[float]]:
    """Fit weighted k-means centroids. With at most `num_cartons` distinct sizes, return the sizes themselves."""
    points_df = sizes_df.select(
        F.array(*DIMENSION_COLS).cast("array<double>").alias("sides"), "boxes"
    )
    first_rows = points_df.take(num_cartons + 1)
    if len(first_rows) <= num_cartons:
        return [row.sides for row in first_rows] or [[0.0] * len(DIMENSION_COLS)]
    kmeans = KMeans(
        k=num_cartons,
        weightCol="boxes",
        initSteps=5,
        tol=CONVERGENCE_TOLERANCE_INCHES,
        maxIter=MAX_ITERATIONS,
        seed=seed,
    )
    model = kmeans.fit(points_df.withColumn("features", array_to_vector("sides")))
    return [centroid.tolist() for centroid in model.clusterCenters()]
