"""K-means over integer vectors with a table of distances to fixed pivots (LAESA).

The distances from every vector to a few pivots are computed once and stored with it. For a vector x,
a pivot p and a centroid c, |d(x, p) - d(c, p)| is a lower bound of d(x, c). So in each round a
handful of stored numbers rules out most centroids, and only the others get an exact distance, in
integers. What moves between tasks is one row of sums for each task and centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.tables import pick, settled

#: Components beyond this size are left out with their vector, so that distances fit 64 bits.
LARGEST = 1 << 27
#: Share by which a stored distance may differ from the true one; keeps bounds safe from rounding.
SLACK = 1e-9


@dataclass
class Clustering:
    """``vectors`` holds id, cluster and (squared) distance; ``centroids`` one row for each cluster."""

    vectors: DataFrame
    centroids: np.ndarray


def whole_numbers(vector: Column, size: int, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null unless there are ``size`` finite ones."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    return F.when((F.size(vector) == size) & fits, scaled)


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances between integer points, one row for each of ``points``."""
    return np.stack([np.sqrt(((points - other) ** 2).sum(axis=1)) for other in others], axis=1)


def nearest(points: np.ndarray, stored: np.ndarray, centroids: np.ndarray,
            to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of each point's nearest centroid, and how many distances it took.

    ``stored`` are the points' distances to the pivots, ``to_pivots`` those of the centroids. Of
    equally near centroids the one with the smaller number wins.
    """
    bounds = np.zeros((len(points), len(centroids)))
    for pivot in range(stored.shape[1]):
        np.maximum(bounds, np.abs(stored[:, pivot, None] - to_pivots[None, :, pivot]), out=bounds)
    reach = bounds - SLACK * (stored.max(axis=1, initial=0)[:, None] + to_pivots.max(axis=1, initial=0))
    best = reach.argmin(axis=1)
    exact = ((points - centroids[best]) ** 2).sum(axis=1)
    first, computed = best.copy(), len(points)
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero((reach[:, number] <= np.sqrt(exact)) & (first != number))
        squares = ((points[left] - centroid) ** 2).sum(axis=1)
        better = (squares < exact[left]) | ((squares == exact[left]) & (number < best[left]))
        best[left[better]], exact[left[better]] = number, squares[better]
        computed += len(left)
    return best, exact, computed


def clustered(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", size: int = 64,
              scale: int = 64, clusters: int = 16, rounds: int = 3, n_pivots: int = 8, seed: int = 1) -> Clustering:
    """Cluster vectors by ``rounds`` of k-means on their components times ``scale``, rounded down.

    The first centroids are the vectors whose ids have the smallest SHA-256 of ``seed:id``; equal ids
    follow the order of their vectors. The first ``n_pivots`` of them are also the pivots. A centroid
    without vectors stays where it is. Vectors that are null or of another size, or hold a null, NaN,
    infinite or huge component, are left out. With fewer vectors than clusters, each starts one.
    """
    points = (pick(vectors, id=id_column, vector=vector_column)
              .select("id", whole_numbers(F.col("vector"), size, scale).alias("point"))
              .where(F.col("point").isNotNull()))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    centroids = np.array([row["point"] for row in points.orderBy(order, "point").limit(clusters).collect()],
                         np.int64).reshape(-1, size)
    pivots = centroids[:n_pivots]

    @F.arrow_udf("array<double>")
    def to_pivots(column: pa.Array) -> pa.Array:
        found = _distances(_matrix(column, size), pivots)
        return pa.FixedSizeListArray.from_arrays(found.ravel(), len(pivots)).cast(pa.list_(pa.float64()))

    if not len(centroids):
        return Clustering(points.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")),
                          centroids)
    stored = settled(points.withColumn("stored", to_pivots("point")))
    for _ in range(rounds):
        means = _sums(stored, centroids, pivots).groupBy("cluster").agg(
            F.sum("n").alias("n"), *(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(size)))
        moved = centroids.copy()
        for cluster, n, *sums in means.collect():  # one row for each cluster
            moved[cluster] = [total // n for total in sums]
        centroids = moved
    return Clustering(_assigned(stored, centroids, pivots), centroids)


def _search(batch: pa.RecordBatch, centroids: np.ndarray, pivots: np.ndarray, of_centroids: np.ndarray):
    points = _matrix(batch["point"], centroids.shape[1])
    return points, *nearest(points, _matrix(batch["stored"], len(pivots)), centroids, of_centroids)[:2]


def _sums(stored: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> DataFrame:
    """For each task and centroid, the number and the component sums of the vectors nearest to it."""
    of_centroids = _distances(centroids, pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            points, best, _ = _search(batch, centroids, pivots, of_centroids)
            n += np.bincount(best, minlength=len(centroids))
            for cluster in np.unique(best):
                sums[cluster] += points[best == cluster].sum(axis=0)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int32()), "n": n[used],
                                          "sums": pa.array(sums[used].tolist(), pa.list_(pa.int64()))})

    return stored.select("point", "stored").mapInArrow(run, "cluster int, n bigint, sums array<bigint>")


def _assigned(stored: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> DataFrame:
    """Columns id, cluster, distance: every vector with its nearest centroid."""
    of_centroids = _distances(centroids, pivots)

    @F.arrow_udf("struct<cluster:int,distance:bigint>")
    def assign(point: pa.Array, distances: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([point, distances], ["point", "stored"])
        _, best, exact = _search(batch, centroids, pivots, of_centroids)
        return pa.StructArray.from_arrays([pa.array(best, pa.int32()), pa.array(exact, pa.int64())],
                                          ["cluster", "distance"])

    return stored.select("id", assign("point", "stored").alias("found")).select("id", "found.*")
