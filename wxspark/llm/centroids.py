"""Clustering vectors around centroids, in exact integer arithmetic.

Distances to a few fixed pivots are kept with every vector. By Ptolemy's
inequality, each pair of pivots bounds the distance to a centroid from below.
Only centroids that may still be the nearest one are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved

#: Largest size of a component as an integer, so that every squared distance fits a long.
LARGEST = 1 << 26
#: How many of the first centroids serve as pivots.
PIVOTS = 6
#: What rounding can change in a bound, as a share of the numbers it is made from.
SLACK = 1e-12


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of ``a`` and ``b``, or one vector ``b``."""
    apart = a - b
    return (apart * apart).sum(axis=-1)


def pivot_pairs(pivots: np.ndarray) -> list[tuple[int, int, float]]:
    """Pairs of different pivots and the distance between them."""
    pairs = ((a, b, float(squared(pivots[a], pivots[b])) ** 0.5) for a, b in combinations(range(len(pivots)), 2))
    return [x for x in pairs if x[2] > 0]


def lower_bounds(own: np.ndarray, other: np.ndarray, pairs: list[tuple[int, int, float]]) -> np.ndarray:
    """What the distance of each vector to one centroid is at least, from both their distances to the pivots.

    Of four points, the product of two opposite distances is never more than the
    other two products together. Bounds are lowered by more than rounding can add.
    """
    least = np.zeros(len(own))
    for a, b, apart in pairs:
        left, right = own[:, a] * other[b], own[:, b] * other[a]
        np.maximum(least, (np.abs(left - right) - SLACK * (left + right)) / apart, out=least)
    return least * (1 - SLACK)


def nearest(vectors: np.ndarray, kept: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and squared distance to it for each vector; of equally near ones, the first.

    ``kept`` has the distances of the vectors to the pivots.
    """
    pairs = pivot_pairs(pivots)
    places = np.sqrt(np.array([squared(pivots, x) for x in centroids], np.float64))
    bounds = np.stack([lower_bounds(kept, x, pairs) for x in places], axis=1)
    cluster = bounds.argmin(axis=1)
    distance = squared(vectors, centroids[cluster])
    for i, centroid in enumerate(centroids):
        left = np.flatnonzero((bounds[:, i] * bounds[:, i] * (1 - SLACK) <= distance) & (cluster != i))
        own = squared(vectors[left], centroid)
        closer = (own < distance[left]) | (own == distance[left]) & (i < cluster[left])
        cluster[left[closer]], distance[left[closer]] = i, own[closer]
    return cluster, distance


def as_integers(vectors: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and the components of those as floor(scale * x)."""
    lengths = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    right = pa.array(lengths == size)
    values = vectors.filter(right).flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, size)
    with np.errstate(all="ignore"):
        values = np.floor(scale * values)
        good = (np.abs(values) <= LARGEST).all(axis=1)
    usable = lengths == size
    usable[usable] = good
    return usable, values[good].astype(np.int64)


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    size: int = 64,
    scale: int = 64,
    seed: str = "1",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster vectors by Lloyd's method, with components as the integers floor(``scale`` * x).

    The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<id>``. Each round assigns every vector to the nearest centroid and
    moves each centroid to the floor of its vectors' mean; an empty one stays.
    Sums are exact, so the result doesn't depend on how rows are dealt.

    Returns a row for each usable vector: its id, ``cluster``, squared
    ``distance``, ``cluster_inertia`` and ``inertia`` (distances summed over its
    cluster and over all, null beyond a long) and ``centroid_sha256``.
    Null vectors and those of another length, with null or non-finite components
    or with integers beyond 2**26 aren't usable and have no row. Repeated rows
    count one by one. With fewer usable vectors than ``clusters``, each starts a
    cluster.
    """
    own = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    kind = own.schema["id"].dataType.simpleString()

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, values = as_integers(batch.column("vector"), size, scale)
            yield pa.RecordBatch.from_arrays([batch.column("id").filter(pa.array(usable)), pa.array([x.tobytes() for x in values], pa.binary())], ["id", "vector"])

    points = own.mapInArrow(quantise, f"id {kind}, vector binary")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([np.frombuffer(x["vector"], np.int64) for x in first]).reshape(-1, size)
    pivots = centroids[:PIVOTS]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = unpacked(batch.column("vector"), np.int64)
            kept = np.sqrt(np.stack([squared(values, x) for x in pivots], axis=1).astype(np.float64)) if len(values) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([x.tobytes() for x in kept], pa.binary())], ["id", "vector", "pivots"])

    def unpacked(column: pa.Array, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = unpacked(batch.column("vector"), np.int64)
        return values, *nearest(values, unpacked(batch.column("pivots"), np.float64), centroids, pivots)

    points = saved(points.mapInArrow(measure, f"id {kind}, vector binary, pivots binary"), "points")
    for _ in range(rounds if len(first) else 0):

        def add(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for batch in batches:
                if len(batch):
                    values, cluster, _ = assigned(batch, centroids)
                    np.add.at(sums, cluster, values)
                    counts += np.bincount(cluster, minlength=len(counts))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(counts)), pa.int32()), pa.array(counts), pa.array(sums.tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

        total = points.mapInArrow(add, "cluster int, n long, sums array<long>").groupBy("cluster")
        # One row for each centroid.
        moved = total.agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(size))).alias("sums")).where("n > 0").collect()
        centroids = centroids.copy()
        for x in moved:
            centroids[x["cluster"]] = np.array(x["sums"]) // x["n"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, cluster, distance = assigned(batch, centroids)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    done = saved(points.mapInArrow(assign, f"id {kind}, cluster int, distance long"), "assigned")
    sums = {x["cluster"]: x["inertia"] for x in done.groupBy("cluster").agg(F.expr("try_sum(distance)").alias("inertia")).collect()}
    whole = None if None in sums.values() or sum(sums.values()) >= 1 << 63 else sum(sums.values())
    digests = [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in centroids.tolist()]
    each = [(i, own, whole, digests[i]) for i, own in sums.items()]
    facts = done.sparkSession.createDataFrame(each, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return done.join(F.broadcast(facts), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
