"""K-means over integer vectors, where a tournament of bisectors finds the nearest centroid.

The plane halfway between two centroids is a normal and a threshold, both
whole numbers, worked out once for each pair. One linear test against it tells
which of the two is nearer to a vector; k - 1 tests leave the nearest of k
centroids, and no distance is computed on the way. Everything is exact, so
results don't depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstats.llm.common import stored
from popstats.sources.tables import read_table

EMBEDDINGS = "embeddings"
LARGEST = 1 << 27


class Bisectors:
    """The normals and thresholds between all pairs of centroids."""

    def __init__(self, centroids: np.ndarray):
        squares = (centroids * centroids).sum(axis=1)
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's nearest centroid; of equally near ones the smallest."""
        winner = np.zeros(len(vectors), np.int64)
        for challenger in range(1, len(self.normals)):
            side = np.einsum("ij,ij->i", vectors, self.normals[winner, challenger])
            winner[side > self.thresholds[winner, challenger]] = challenger
        return winner


def integer_vectors(embeddings: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: floor(scale * component) of the rows with ``size`` finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    # NaN is greater than infinity here, so one comparison leaves out both.
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where((F.size("embedding") == size) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(whole, lambda x: F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST))).alias("vector"),
    )


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids as the floored means of the vectors nearest to them; one without vectors stays."""
    size = centroids.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bisectors = Bisectors(centroids)
        total, count = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            rows = matrix(batch.column("vector"), size)
            nearest = bisectors.nearest(rows)
            np.add.at(total, nearest, rows)
            count += np.bincount(nearest, minlength=len(count))
        cluster, component = np.indices(total.shape)
        columns = [cluster.ravel(), component.ravel(), total.ravel(), np.repeat(count, size)]
        yield pa.record_batch(list(map(pa.array, columns)), ["cluster", "component", "total", "n"])

    parts = vectors.select("vector").mapInArrow(sums, "cluster long, component long, total long, n long")
    out = centroids.copy()
    # One row per centroid and component, whatever the number of vectors.
    for row in parts.groupBy("cluster", "component").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")
    ).collect():
        if row["n"]:
            out[row["cluster"], row["component"]] = int(row["total"]) // row["n"]
    return out


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors whose ids have the smallest SHA-256 with the seed, a choice that any run repeats."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    return np.array([row["vector"] for row in first], np.int64)


def clusters(
    embeddings: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3
) -> DataFrame:
    """Each vector's ``cluster``, squared ``distance`` to its centroid, and the sums of distances.

    ``cluster_inertia`` sums the distances of its cluster and ``inertia`` those of all;
    ``centroid`` holds the centroid's components. Vectors of another length or
    with a component that is null or not finite are left out; components are
    held to ±2**27 after scaling, so that no distance exceeds a long. Rows
    that repeat an id are separate vectors, and those without one become first
    centroids last. With fewer than k vectors there are as many clusters, and
    an empty table gives no rows. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    vectors = stored(integer_vectors(embeddings, size, scale), "vectors")
    centroids = first_centroids(vectors, k, seed).reshape(-1, size)
    if len(centroids):
        for _ in range(rounds):
            centroids = moved(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bisectors = Bisectors(centroids)
        for batch in batches:
            rows = matrix(batch.column("vector"), size)
            nearest = bisectors.nearest(rows)
            apart = rows - centroids[nearest]
            columns = [batch.column("vec_id"), pa.array(nearest, pa.int32()), pa.array((apart * apart).sum(axis=1))]
            yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])

    assigned = stored(vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    distances = F.sum(F.col("distance").cast("decimal(38,0)"))
    by_cluster = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(distances.alias("total")).collect()}
    inertia = sum(by_cluster.values())
    about = [(c, by_cluster[c], inertia, centroids[c].tolist()) for c in sorted(by_cluster)]
    described = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # At most k rows.
    return assigned.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", *described.columns[1:])


def clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the embeddings of a data folder, each centroid told by the SHA-256 of its components."""
    found = clusters(read_table(spark, root, EMBEDDINGS))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
