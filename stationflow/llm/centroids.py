"""Exact k-means over integer vectors, with N-simplex projection in front of the distances.

A few pivots span a simplex.  From its distances to the pivots, each vector
gets a place above that simplex, its apex (Connor et al., "High-Dimensional
Simplexes for Supermetric Search", 2017).  The distance between two apexes is
a lower bound of the distance between their vectors, and with one of them
mirrored below the simplex an upper bound.  Apexes are computed once for all
rounds.  In each round the bounds rule out most centroids, and the
rest are compared in exact integers, so rounding never decides an assignment.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.session import stored
from stationflow.sources.tables import load_table

CLUSTERS = 16
ROUNDS = 3
PIVOTS = 12
LENGTH = 64
SCALE = 64
SEED = 1
_LONG_MAX = 2**63 - 1
# Components are held at this size: doubles are exact up to it.
_WIDEST = 2.0**53
_ROWS = 4096
# Relative error that rounding may leave in a squared bound.
_SLACK = 1e-5


def whole_vectors(column: pa.Array, length: int, scale: float) -> np.ndarray:
    """Rows of whole numbers ``floor(scale * x)``, as doubles, from a column of equally long lists."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(values * scale), -_WIDEST, _WIDEST).reshape(-1, length)


def _integers(vectors: np.ndarray) -> np.ndarray:
    """The same whole numbers in a type in which squared distances are exact."""
    fits = not vectors.size or np.abs(vectors).max() <= np.sqrt(2.0**60 / vectors.shape[1]) / 2
    return vectors.astype(np.int64) if fits else np.vectorize(int, otypes=[object])(vectors)


class Simplex:
    """Pivots in general position, and the apexes of vectors above them."""

    def __init__(self, candidates: np.ndarray, most: int = PIVOTS) -> None:
        chosen, beside = [0], candidates - candidates[0]
        axes: list[np.ndarray] = []
        while len(chosen) < min(most, len(candidates)):
            heights = np.linalg.norm(beside, axis=1)
            top = int(heights.argmax())
            # A nearly flat simplex would turn rounding into large errors.
            if heights[top] <= 1e-3 * np.abs(candidates - candidates[0]).max():
                break
            axes.append(beside[top] / heights[top])
            beside = beside - np.outer(beside @ axes[-1], axes[-1])
            chosen.append(top)
        self.pivots = candidates[chosen]
        edges = self.pivots[1:] - self.pivots[0]
        self.base = edges @ np.array(axes).reshape(-1, candidates.shape[1]).T
        self.solve = np.linalg.inv(self.base) if len(edges) else self.base

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """One row for each vector: its place along the simplex, then its height above it."""
        squared = np.stack([((vectors - pivot) ** 2).sum(1) for pivot in self.pivots], 1)
        along = (squared[:, :1] - squared[:, 1:] + (self.base**2).sum(1)) / 2 @ self.solve.T
        height = np.sqrt(np.maximum(squared[:, 0] - (along**2).sum(1), 0))
        return np.column_stack([along, height])


def possible(apexes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Which centroids (columns) may be nearest to each vector (rows), by the apexes of both."""
    sizes, others = (apexes**2).sum(1)[:, None], (centres**2).sum(1)
    lower = np.maximum(sizes + others - 2 * apexes @ centres.T, 0)
    upper = lower + 4 * np.outer(apexes[:, -1], centres[:, -1])
    return lower <= upper.min(1, keepdims=True) + _SLACK * (sizes + others.max())


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and exact squared distance of each vector's nearest centroid; ties go to the smaller number."""
    rows, numbers = np.nonzero(possible(apexes, centres))
    both = _integers(np.concatenate([vectors, centroids]))
    distances = ((both[rows] - both[len(vectors) + numbers]) ** 2).sum(1)
    order = np.lexsort((numbers, distances, rows)) if distances.dtype != object else np.array(
        sorted(range(len(rows)), key=lambda i: (rows[i], distances[i], numbers[i])), np.int64)
    first = order[np.flatnonzero(np.diff(rows[order], prepend=-1))]
    return numbers[first], distances[first]


def _batches(batches: Iterator[pa.RecordBatch], length: int, scale: float) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            apexes = part.column("apex").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
            yield part, whole_vectors(part.column("vector"), length, scale), apexes


def cluster_vectors(embeddings: DataFrame, vector: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    length: int = LENGTH, scale: float = SCALE, seed: int = SEED) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id``, ``cluster`` and squared ``distance`` of each usable vector, and the centroids.

    Usable are vectors of ``length`` components, none null or non-finite;
    the others are left out.  Each component becomes ``floor(scale * x)``.  The
    first centroids are the vectors whose ``seed:vec_id`` has the smallest
    SHA-256; fewer vectors make fewer clusters.  A centroid moves to the floor
    of its vectors' mean, and one without vectors stays.  Rows with one
    ``vec_id``, or none, are vectors of their own.  A distance beyond 64 bits is
    held at the greatest long.  Only the centroids and their sums, never rows,
    pass through Spark's driver.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.where((F.size(vector) == length) & finite).select("vec_id", F.col(vector).alias("vector"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).select("vector").toArrow()
    result = "vec_id long, cluster int, distance long"
    if not first.num_rows:
        return embeddings.sparkSession.createDataFrame([], result), []
    centroids = whole_vectors(first.column("vector").combine_chunks(), length, scale)
    simplex = Simplex(centroids)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(whole_vectors(batch.column("vector"), length, scale))
            offsets = np.arange(0, apexes.size + 1, apexes.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, apexes.ravel())], names=["vec_id", "vector", "apex"])

    projected = stored(usable.mapInArrow(project, usable.withColumn("apex", F.lit(None).cast("array<double>")).schema), "apexes")

    def sums(centroids: np.ndarray, centres: np.ndarray):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((len(centroids), length + 1), object)
            for _, vectors, apexes in _batches(batches, length, scale):
                numbers, _ = nearest(vectors, apexes, centroids, centres)
                counted = _integers(np.column_stack([vectors, np.ones(len(vectors))]))
                for number in np.unique(numbers):
                    totals[number] += counted[numbers == number].sum(0).astype(object)
            cells = [(c, p, int(totals[c, p])) for c in range(len(centroids)) if totals[c, length] for p in range(length + 1)]
            yield pa.RecordBatch.from_arrays([pa.array([cell[i] for cell in cells], kind) for i, kind in enumerate(
                (pa.int32(), pa.int32(), pa.decimal128(38, 0)))], names=["cluster", "part", "total"])

        return add

    for _ in range(rounds):
        moved = projected.mapInArrow(sums(centroids, simplex.apexes(centroids)), "cluster int, part int, total decimal(38,0)")
        totals = {(r["cluster"], r["part"]): int(r["total"]) for r in moved.groupBy("cluster", "part").agg(F.sum("total").alias("total")).collect()}
        centroids = np.array([[totals[c, p] // totals[c, length] for p in range(length)] if (c, length) in totals else centroids[c]
                              for c in range(len(centroids))], np.float64)
    centres = simplex.apexes(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, vectors, apexes in _batches(batches, length, scale):
            numbers, distances = nearest(vectors, apexes, centroids, centres)
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(numbers, pa.int32()), pa.array(np.minimum(distances, _LONG_MAX), pa.int64())],
                names=["vec_id", "cluster", "distance"])

    assigned = stored(projected.mapInArrow(assign, result), "clusters")
    return assigned, [[int(x) for x in centroid] for centroid in centroids]


def embeddings_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every usable embedding, with the inertia of its cluster and of all, and a digest of its centroid."""
    assigned, centroids = cluster_vectors(load_table(spark, data_dir, "embeddings"))
    spread = {r["cluster"]: int(r["spread"]) for r in
              assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("spread")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    rows = [(number, min(inertia, _LONG_MAX), min(sum(spread.values()), _LONG_MAX), digests[number]) for number, inertia in spread.items()]
    described = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
