"""Weighted k-means for high-dimensional, sparse binary vectors.

Spark's solver collects a dense, full-length sum for every cluster in every iteration. This
implementation finds the same clusters, but omits unused features from the centroids and collects
only the deltas to the sums. The deltas are integers, so no floating-point error accumulates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancymill.operators.workers import register_module_by_value

register_module_by_value(__name__)

# Cluster assignment of every row before the first iteration.
_NO_CLUSTER = -1

# Sentinel feature index appended to every row, so its sum is the cluster's total weight.
_TOTAL_WEIGHT_INDEX = 2**31 - 1

# Value of the VectorUDT ``type`` field for sparse vectors.
_SPARSE_VECTOR_TYPE = 0


@dataclass(frozen=True)
class Centroids:
    """Centroid matrix with a row per cluster and a column per sorted feature index in ``slots``."""

    slots: np.ndarray
    values: np.ndarray


def fit_centroids(
    df: DataFrame, weight_col: str, clusters: int, seed: int, tolerance: float
) -> Centroids:
    """Run k-means on the sparse ``features`` until no centroid moves more than ``tolerance``.

    Weights must be integers. With fewer distinct vectors than ``clusters``, each is a centroid.
    """
    points_df = df.select(
        _active_feature_indices().alias("slots"), F.col(weight_col).alias("weight")
    ).persist()
    try:
        return _run_lloyd_iterations(
            points_df, _init_centroids(points_df, clusters, seed), tolerance
        )
    finally:
        points_df.unpersist()


def with_nearest_centroid(
    df: DataFrame, centroids: Centroids, output_col: str
) -> DataFrame:
    """Add a column with the index of the centroid nearest to each row's sparse ``features``."""
    return df.withColumn(
        output_col,
        _nearest_centroid(
            _active_feature_indices(), _broadcast_centroids(df.sparkSession, centroids)
        ),
    )


def _active_feature_indices() -> Column:
    return F.unwrap_udt("features")["indices"]


def _init_centroids(points_df: DataFrame, clusters: int, seed: int) -> Centroids:
    """Run Spark's k-means|| on all points, omitting unused features as they affect no distance."""
    feature_indices = np.sort(
        points_df.select(F.explode("slots")).distinct().toArrow()[0].to_numpy()
    )

    @F.arrow_udf(VectorUDT())
    def to_compact_vectors(active_indices: pa.Array) -> pa.Array:
        offsets = np.append(0, active_indices.value_lengths().to_numpy().cumsum())
        positions = feature_indices.searchsorted(
            active_indices.flatten().to_numpy()
        ).astype(np.int32)
        fields = {
            "type": np.full(len(active_indices), _SPARSE_VECTOR_TYPE, np.int8),
            "size": np.full(len(active_indices), len(feature_indices), np.int32),
            "indices": pa.ListArray.from_arrays(offsets, positions),
            "values": pa.ListArray.from_arrays(offsets, np.ones(len(positions))),
        }
        return pa.record_batch(fields).to_struct_array()

    vectors_df = points_df.select(
        to_compact_vectors("slots").alias("features"), "weight"
    )
    # The default block solver fails when there are fewer distinct vectors than clusters.
    kmeans = KMeans(k=clusters, seed=seed, maxIter=0, solver="row", weightCol="weight")
    return Centroids(feature_indices, np.array(kmeans.fit(vectors_df).clusterCenters()))


def _run_lloyd_iterations(
    points_df: DataFrame, centroids: Centroids, tolerance: float
) -> Centroids:
    """Run Lloyd's algorithm to convergence. Empty clusters keep their previous centroid."""
    feature_indices = centroids.slots
    centers = centroids.values
    cluster_sums = np.zeros((len(centers), len(feature_indices) + 1), np.int64)
    previous_cluster = F.lit(_NO_CLUSTER)
    broadcasts = []
    try:
        while True:
            broadcasts.append(
                _broadcast_centroids(
                    points_df.sparkSession, Centroids(feature_indices, centers)
                )
            )
            current_cluster = _nearest_centroid(F.col("slots"), broadcasts[-1])
            deltas = _compute_cluster_deltas(
                points_df, previous_cluster, current_cluster
            ).toArrow()
            cluster, feature_index, delta = (
                column.to_numpy() for column in deltas.columns
            )
            cluster_sums[cluster, feature_indices.searchsorted(feature_index)] += delta

            cluster_weights = cluster_sums[:, -1:]
            new_centers = np.where(
                cluster_weights > 0,
                cluster_sums[:, :-1] * (1 / np.maximum(cluster_weights, 1)),
                centers,
            )
            if np.square(new_centers - centers).sum(axis=1).max() <= tolerance**2:
                return Centroids(feature_indices, new_centers)
            previous_cluster, centers = current_cluster, new_centers
            if len(broadcasts) > 1:
                broadcasts.pop(0).destroy()
    finally:
        for broadcast in broadcasts:
            broadcast.destroy()


def _compute_cluster_deltas(
    points_df: DataFrame, previous_cluster: Column, current_cluster: Column
) -> DataFrame:
    """Return the net weight ``change`` per ``cluster`` and ``slot`` from reassigned points."""
    deltas_sql = """inline(IF(before = now, NULL, array(
        struct(now AS cluster, weight AS change), struct(before AS cluster, -weight AS change))))"""
    return (
        points_df.withColumns({"before": previous_cluster, "now": current_cluster})
        .selectExpr("slots", deltas_sql)
        .where(F.col("cluster") != _NO_CLUSTER)
        .select(
            "cluster",
            F.explode(F.array_append("slots", _TOTAL_WEIGHT_INDEX)).alias("slot"),
            "change",
        )
        .groupBy("cluster", "slot")
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
    )


def _broadcast_centroids(spark: SparkSession, centroids: Centroids) -> Broadcast:
    # ``cumsum`` adds sequentially, like Spark; ``sum`` adds pairwise and would round differently.
    norms = np.sqrt([np.square(center).cumsum()[-1] for center in centroids.values])
    return spark.sparkContext.broadcast((centroids.slots, centroids.values, norms))


def _nearest_centroid(active_indices: Column, centroids_broadcast: Broadcast) -> Column:
    """Return the index of the first nearest centroid, rounding like Spark to match it on ties."""

    def assign_clusters(points: pa.Array) -> pa.Array:
        feature_indices, centers, norms = centroids_broadcast.value
        nonzero_counts = points.value_lengths().to_numpy()
        flat_indices = points.flatten().to_numpy()
        positions = feature_indices.searchsorted(flat_indices).clip(
            max=len(feature_indices) - 1
        )
        is_known = feature_indices[positions] == flat_indices
        row_indices, positions = (
            np.repeat(np.arange(len(points)), nonzero_counts)[is_known],
            positions[is_known],
        )
        dot_products = np.array(
            [
                np.bincount(row_indices, center[positions], len(points))
                for center in centers
            ]
        )
        squared_distances = (
            np.square(norms)[:, None]
            + np.square(np.sqrt(nonzero_counts))
            - 2 * dot_products
        )
        return pa.array(squared_distances.argmin(axis=0), pa.int32())

    return F.arrow_udf(assign_clusters, "int")(active_indices)
