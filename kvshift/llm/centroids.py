"""Clustering of vectors around centroids, with distances ruled out by Ptolemy's inequality.

Vectors and centroids have integer components, so distances and means are exact and the result depends on
neither the number of tasks nor their order.  For any points q, u, p and s,
``d(q,u) * d(p,s) >= |d(q,p) * d(u,s) - d(q,s) * d(u,p)|``.  Each vector's distances to a few fixed pivots are
computed once and saved; with the centroids' distances to them, every pair of pivots gives a lower bound on the
distance from vector to centroid.  Only centroids that no bound rules out are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvshift.session import new_run_dir

PIVOT_PAIRS = 4
"""Pairs of pivots; more of them rule out more centroids but cost more to look at."""

BLOCK_ROWS = 2048
"""Vectors compared at once."""

SLACK = 1e-9
"""Part by which bounds are lowered, far more than the rounding of their few operations."""

LARGEST = 1 << 26
"""Components must be smaller than this, so that a squared distance fits a long."""


def whole_components(vector: Column, scale: int, dimensions: int) -> Column:
    """``floor(scale * x)`` of every component, or null for vectors of another length or with gaps in them."""
    usable = (F.size(vector) == dimensions) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def _squares(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors from an integer point."""
    gap = vectors - point
    return np.einsum("ij,ij->i", gap, gap)


def pivot_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Lower bounds on the distance of each vector from each centroid, never above the true distance."""
    best = np.zeros((len(to_pivots), len(centroids)))
    of_centroids = np.sqrt(np.stack([_squares(centroids, p) for p in pivots], 1).astype(float))
    for i in range(0, len(pivots) - 1, 2):
        apart = float(_squares(pivots[i : i + 1], pivots[i + 1])[0]) ** 0.5
        if apart == 0:
            continue
        one = to_pivots[:, i, None] * of_centroids[None, :, i + 1]
        two = to_pivots[:, i + 1, None] * of_centroids[None, :, i]
        np.maximum(best, (np.abs(one - two) - SLACK * (one + two)) / apart, out=best)
    return best * (1 - SLACK)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector and the exact squared distance; ties go to the smaller number."""
    bounds = pivot_bounds(to_pivots, centroids, pivots)
    cluster = bounds.argmin(1)
    gap = vectors - centroids[cluster]
    distance = np.einsum("ij,ij->i", gap, gap)
    left = bounds**2 <= distance[:, None] * (1 + SLACK)
    for c in range(len(centroids)):
        rows = np.flatnonzero(left[:, c] & (cluster != c) & (bounds[:, c] ** 2 <= distance * (1 + SLACK)))
        found = _squares(vectors[rows], centroids[c])
        closer = (found < distance[rows]) | (found == distance[rows]) & (c < cluster[rows])
        cluster[rows[closer]], distance[rows[closer]] = c, found[closer]
    return cluster, distance


def _pivots(starts: np.ndarray) -> np.ndarray:
    """Pairs of starting points that lie far apart, by a walk from each to the one farthest from those taken."""
    taken = [0] if len(starts) else []
    while len(taken) < min(2 * PIVOT_PAIRS, len(starts)):
        away = np.min([_squares(starts, starts[t]) for t in taken], 0)
        away[taken] = -1
        taken.append(int(away.argmax()))
    return starts[taken]


def cluster_vectors(
    vectors: DataFrame, start_order: Column, k: int = 40, rounds: int = 5, scale: int = 256, dimensions: int = 64,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """``id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every usable vector.

    The first ``k`` vectors by ``start_order`` are the first centroids.  Each round assigns all vectors to
    their nearest centroid and moves it to the floor of their mean; a centroid without vectors stays.  Then all
    are assigned once more.  ``distance`` is squared, in scaled units; inertia is its sum over the cluster and
    over all.  Vectors that are null, of another length or hold a null or non-finite component are left out;
    fewer than ``k`` vectors make fewer centroids, and an empty table gives no rows.  Rows that repeat an id count
    as vectors of their own.  Components beyond the range in which distances fit a long raise an error.
    """
    spark = vectors.sparkSession
    whole = vectors.select(
        F.col(id_col).alias("id"), start_order.alias("start"), whole_components(F.col(vector_col), scale, dimensions).alias("x")
    ).where("x IS NOT NULL")
    first = whole.orderBy(F.col("start").asc_nulls_last(), "x").limit(k).collect()
    centroids = np.array([r["x"] for r in first], np.int64).reshape(len(first), dimensions)
    pivots = _pivots(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), "int64")
            if x.size and max(int(x.max()), -int(x.min())) >= LARGEST:
                raise ValueError(f"components must be smaller than {LARGEST // scale}")
            away = np.sqrt(np.stack([_squares(x, p) for p in pivots], 1).astype(float)) if len(x) else np.zeros((0, 1))
            yield pa.record_batch(
                [batch.column("id"), pa.array(list(x.astype("int32")), pa.list_(pa.int32())), pa.array(list(away), pa.list_(pa.float64()))],
                names=["id", "x", "away"],
            )

    id_type = whole.schema["id"].dataType.simpleString()
    saved = new_run_dir(spark, "pivot-distances")
    whole.select("id", "x").mapInArrow(measure, f"id {id_type}, x array<int>, away array<double>").write.parquet(saved)
    measured = spark.read.schema(f"id {id_type}, x array<int>, away array<double>").parquet(saved)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(low, BLOCK_ROWS)
                x = _matrix(part.column("x"), "int64")
                yield part.column("id"), x, *nearest(x, _matrix(part.column("away"), "float64"), centroids, pivots)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((len(centroids), dimensions), np.int64), np.zeros(len(centroids), np.int64)
        for _, x, cluster, _ in assigned(batches):
            np.add.at(sums, cluster, x)
            counts += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(counts)
        yield pa.record_batch(
            [pa.array(used, pa.int32()), pa.array(counts[used]), *(pa.array(sums[used, i]) for i in range(dimensions))],
            names=["cluster", "n", *(f"s{i}" for i in range(dimensions))],
        )

    sum_columns = [f"s{i}" for i in range(dimensions)]
    sums_ddl = "cluster int, n bigint, " + ", ".join(f"{c} bigint" for c in sum_columns)
    for _ in range(rounds if len(centroids) else 0):
        # One row per centroid comes back.
        found = measured.mapInArrow(totals, sums_ddl).groupBy("cluster").agg(*(F.sum(c).alias(c) for c in ["n", *sum_columns])).collect()
        moved = centroids.copy()
        for r in found:
            moved[r["cluster"]] = [r[c] // r["n"] for c in sum_columns]
        centroids = moved

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in assigned(batches):
            yield pa.record_batch([ids, pa.array(cluster, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"])

    out = new_run_dir(spark, "assigned-vectors")
    measured.mapInArrow(last, f"id {id_type}, cluster int, distance bigint").write.parquet(out)
    final = spark.read.schema(f"id {id_type}, cluster int, distance bigint").parquet(out)
    inertia = {r["cluster"]: r["total"] for r in final.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame(
        [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    return final.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
