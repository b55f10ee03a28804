"""Clusters of embeddings around centroids, assigned by Orchard's search.

Vectors become whole numbers, so that every distance and mean is exact and a
run gives the same clusters on any number of machines. For each centroid the
others are listed by distance. The search for a vector's nearest centroid walks
the list of the closest one found so far, jumps to another list when it meets a
closer centroid, and stops strictly beyond twice the current distance: nothing
further down can be closer, or as close.

A batch of vectors takes its steps together. Tasks return one sum per cluster,
so the driver sees ``k`` centroids and never the vectors. Rows whose vector is
null, of another length, or holds a null or a non-finite component are left
out. Of an empty table nothing is returned; with fewer than ``k`` vectors there
are as many clusters. Repeated rows count as often as they occur. Columns other
than the id and the vector are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.session import work_root
from wareflow.sources.tables import read_table

CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
SCALE = 64
SEED = 1
SLICE_ROWS = 4096


class Centroids(NamedTuple):
    """``places[c]`` lists all centroids by distance from ``c``, itself first,
    and ``reach[c]`` their squared distances."""

    points: np.ndarray
    places: np.ndarray
    reach: np.ndarray


def with_neighbours(points: np.ndarray) -> Centroids:
    apart = np.stack([np.square(points - p).sum(1) for p in points]) if len(points) else np.zeros((0, 0), np.int64)
    # A centroid's own place comes first even if another has the same point.
    first = apart - np.eye(len(points), dtype=np.int64)
    places = np.argsort(first, axis=1, kind="stable")
    return Centroids(points, places, np.take_along_axis(apart, places, 1))


def nearest(vectors: np.ndarray, centroids: Centroids) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector, the smaller number in a tie, and the
    squared distance to it."""
    points, places, reach = centroids
    n, k = len(vectors), len(points)
    found, best = np.zeros(n, np.int64), np.square(vectors - points[0]).sum(1)
    step, visited = np.ones(n, np.int64), np.zeros((n, k), bool)
    visited[:, 0] = True
    active = np.arange(n)
    while True:
        active = active[step[active] < k]
        active = active[reach[found[active], step[active]] <= 4 * best[active]]
        if not len(active):
            return found, best
        candidate = places[found[active], step[active]]
        step[active] += 1
        new = ~visited[active, candidate]
        rows, candidate = active[new], candidate[new]
        visited[rows, candidate] = True
        distance = np.square(vectors[rows] - points[candidate]).sum(1)
        closer = (distance < best[rows]) | ((distance == best[rows]) & (candidate < found[rows]))
        rows = rows[closer]
        found[rows], best[rows], step[rows] = candidate[closer], distance[closer], 1


def is_whole(vector: Column, dimensions: int) -> Column:
    """True for vectors of ``dimensions`` finite components."""
    # NaN ranks above infinity, and a null component makes the outcome null.
    return (F.size(vector) == dimensions) & F.forall(vector, lambda x: F.abs(x) < F.lit(float("inf")))


def _integers(vectors, dimensions: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component. Values too large for squared
    distances in 64 bits (over a million with 64 components) are cut to the
    largest that fits."""
    most = float(2 ** int((59 - np.log2(dimensions)) / 2))
    scaled = np.floor(np.asarray(vectors, dtype=np.float64).reshape(-1, dimensions) * scale)
    return np.clip(scaled, -most, most).astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch], dimensions: int, scale: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors, a few thousand at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            yield part.column(0), _integers(part.column(1).flatten().to_numpy(zero_copy_only=False), dimensions, scale)


def move_centroids(vectors: DataFrame, centroids: Centroids, scale: int = SCALE) -> Centroids:
    """Each centroid replaced by the mean of its vectors, rounded down; one
    without vectors stays."""
    points = centroids.points
    k, dimensions = points.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for _, rows in _slices(batches, dimensions, scale):
            cluster, _ = nearest(rows, centroids)
            order = np.argsort(cluster, kind="stable")
            held, starts, sizes = np.unique(cluster[order], return_index=True, return_counts=True)
            sums[held] += np.add.reduceat(rows[order], starts)
            counts[held] += sizes
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held), pa.array(counts[held]), pa.array(list(sums[held]), pa.list_(pa.int64()))],
            ["cluster", "n", "sums"])

    parts = vectors.mapInArrow(add_up, "cluster long, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(dimensions)]).alias("sums"))
    moved = points.copy()
    for cluster, n, sums in totals.collect():
        moved[cluster] = [total // n for total in sums]
    return with_neighbours(moved)


def first_centroids(vectors: DataFrame, k: int, dimensions: int, scale: int, seed: int) -> Centroids:
    """The ``k`` vectors whose ids have the smallest hashes."""
    name, vector = vectors.columns
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(name).cast("string")), 256)
    chosen = vectors.orderBy(key.asc_nulls_last(), F.col(vector)).limit(k).select(vector).collect()
    return with_neighbours(_integers([r[0] for r in chosen], dimensions, scale))


def cluster_vectors(vectors: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                    scale: int = SCALE, seed: int = SEED, name: str = "vec_id",
                    vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``(name, cluster, distance)`` of every whole vector after ``rounds``
    moves of the centroids, and the centroids in whole numbers."""
    work_root(vectors.sparkSession)
    vectors = vectors.select(name, vector).where(is_whole(F.col(vector), dimensions))
    centroids = first_centroids(vectors, k, dimensions, scale, seed)
    for _ in range(rounds if len(centroids.points) else 0):
        centroids = move_centroids(vectors, centroids, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in _slices(batches, dimensions, scale):
            cluster, distance = nearest(rows, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)],
                                             [name, "cluster", "distance"])

    kind = vectors.schema[name].dataType.simpleString()
    assigned = vectors.mapInArrow(assign, f"`{name}` {kind}, cluster int, distance long")
    return assigned.checkpoint(), centroids.points


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of each of the ``embeddings``, with the sum of squared distances
    over its cluster and over all, and a digest of its centroid."""
    assigned, points = cluster_vectors(read_table(spark, folder, "embeddings"))
    digests = [(c, hashlib.sha256(",".join(map(str, p.tolist())).encode()).hexdigest()) for c, p in enumerate(points)]
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    total = sum(r.cluster_inertia for r in inertia)
    # One row per centroid, so always small enough to send to every task.
    clusters = spark.createDataFrame([(r.cluster, r.cluster_inertia, total, dict(digests)[r.cluster]) for r in inertia],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])
