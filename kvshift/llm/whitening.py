"""Whitening of vectors along the main directions in which they vary.

The spectrum of the vectors is built where they lie: every task follows its own by rank-one updates
(:mod:`kvshift.llm.spectra`), tasks' spectra are merged in a tree, and a last pass over all vectors measures the
covariance in the basis found and solves the small remaining problem, which leaves only rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvshift.llm.spectra import Spectrum
from kvshift.session import new_run_dir

FOLD = 32
"""Tasks whose results one task merges."""

BLOCK_ROWS = 4096
"""Vectors turned into updates at once."""

FLAT = 1e-12
"""Directions with less than this part of the greatest variance count as constant; they cannot be whitened."""


def fold_tasks(parts: DataFrame, merge: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray | None:
    """The arrays of all tasks merged into one, a few at a time, so that no task or driver holds them all.

    ``parts`` has one column ``part`` of doubles; None if it has no rows.
    """

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: np.ndarray | None = None
        for batch in batches:
            for value in batch.column(0):
                part = value.values.to_numpy(zero_copy_only=False)
                held = part if held is None else merge([held, part])
        if held is not None:
            yield pa.record_batch([pa.array([held], pa.list_(pa.float64()))], names=["part"])

    n = parts.rdd.getNumPartitions()
    while n > 1:
        n = -(-n // FOLD)
        parts = parts.repartition(n).mapInArrow(merged, "part array<double>")
    rows = parts.collect()
    return np.array(rows[0]["part"]) if rows else None


def _vectors(batch: pa.RecordBatch, name: str = "x") -> np.ndarray:
    column = batch.column(name)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _task_parts(fit: DataFrame, summarise: Callable[[Iterator[np.ndarray]], np.ndarray]) -> DataFrame:
    """One array of doubles per task, made of the blocks of its vectors; none for a task without vectors."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (_vectors(b.slice(low, BLOCK_ROWS)) for b in batches for low in range(0, b.num_rows, BLOCK_ROWS))
        first = next(blocks, None)
        if first is not None:
            part = summarise(chain([first], blocks))
            yield pa.record_batch([pa.array([part.ravel()], pa.list_(pa.float64()))], names=["part"])

    return fit.select("x").mapInArrow(walk, "part array<double>")


def _pack(s: Spectrum) -> np.ndarray:
    return np.concatenate([[s.n], s.mean, s.values, s.vectors.ravel()])


def _unpack(part: np.ndarray, d: int) -> Spectrum:
    return Spectrum(int(part[0]), part[1 : d + 1], part[d + 1 : 2 * d + 1], part[2 * d + 1 :].reshape(d, d))


def whiten_vectors(
    vectors: DataFrame, components: int = 16, scale: int = 64, offset: int = 1_000_000, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error`` per vector and component.

    Vectors are taken as whole numbers ``floor(scale * c) + offset`` and each distinct one counts once in the mean and
    covariance.  Components are the covariance's eigenvectors by falling eigenvalue, from 1; ``whitened`` is a
    vector's distance from the mean along one, in standard deviations, and ``explained`` its part of all
    variance.  ``deviation`` is the exact sum of ``(n * x - sum)`` squared over the dimensions, and ``identity_error`` how far
    the whitened covariance is from the identity at most.

    Vectors that are null or hold a null or non-finite component are left out.  So are those whose length is not
    the most frequent one, as they share no space with the others.  Directions without variance give no rows: a table
    whose vectors are all equal, or an empty one, gives none at all.
    """
    spark = vectors.sparkSession
    usable = F.forall(F.col(vector_col), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    whole = vectors.where(usable & (F.size(vector_col) > 0)).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset).alias("x")
    )
    id_type = whole.schema["id"].dataType.simpleString()
    ddl = (
        f"{id_col} {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    )
    length = whole.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if length is None:
        return spark.createDataFrame([], ddl)
    d = length["d"]
    whole = whole.where(F.size("x") == d)
    saved = new_run_dir(spark, "distinct-vectors")
    whole.select("x").distinct().write.parquet(saved)
    fit = spark.read.schema("x array<bigint>").parquet(saved)
    counted = fit.agg(F.count(F.lit(1)).alias("n"), *(F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(d))).first()
    n, sums = counted["n"], [counted[f"s{i}"] for i in range(d)]
    # Distances from a whole number near the mean are exact in double precision.
    near = np.array([s // n for s in sums], np.int64)
    rest = np.array([(s - n * m) / n for s, m in zip(sums, near.tolist())])
    centred = lambda x: (x - near).astype(float) - rest

    def spectrum(blocks: Iterator[np.ndarray]) -> np.ndarray:
        found = Spectrum.empty(d)
        for block in blocks:
            found.add((block - near).astype(float))
        return _pack(found)

    def merged(parts: list[np.ndarray]) -> np.ndarray:
        one, two = (_unpack(p, d) for p in parts)
        one.merge(two)
        return _pack(one)

    basis = _unpack(fold_tasks(_task_parts(fit, spectrum), merged), d).vectors

    def covariance(axes: np.ndarray) -> np.ndarray:
        """The covariance of all distinct vectors along the given axes."""

        def products(blocks: Iterator[np.ndarray]) -> np.ndarray:
            total = np.zeros((axes.shape[1],) * 2)
            for block in blocks:
                y = centred(block) @ axes
                total += y.T @ y
            return total

        return fold_tasks(_task_parts(fit, products), lambda parts: parts[0] + parts[1]).reshape((axes.shape[1],) * 2) / n

    # The basis nearly diagonalises the covariance; solving what is left of it refines the basis.
    small = covariance(basis)
    values, turns = np.linalg.eigh((small + small.T) / 2)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > FLAT * max(values.max(), FLAT)]
    if len(order) == 0:
        return spark.createDataFrame([], ddl)
    axes = basis @ turns[:, order] / np.sqrt(values[order])
    explained = values[order] / np.trace(small)
    error = float(np.abs(covariance(axes) - np.eye(len(order))).max())
    k = len(order)

    def deviations(x: np.ndarray) -> list[int]:
        gaps = x - near
        shift = np.array([s - n * m for s, m in zip(sums, near.tolist())])
        if n * (int(np.abs(gaps).max(initial=0)) + 1) < 2**28:
            return ((n * gaps - shift) ** 2).sum(1).tolist()
        return [sum((n * g - s) ** 2 for g, s in zip(row, shift.tolist())) for row in gaps.tolist()]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(low, BLOCK_ROWS)
                x = _vectors(part)
                rows = len(x)
                yield pa.record_batch(
                    [
                        part.column("id").take(pa.array(np.repeat(np.arange(rows), k))),
                        pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                        pa.array(np.full(rows * k, n, np.int64)),
                        pa.array(deviations(x), pa.int64()).take(pa.array(np.repeat(np.arange(rows), k))),
                        pa.array((centred(x) @ axes).ravel()),
                        pa.array(np.tile(explained, rows)),
                        pa.array(np.full(rows * k, error)),
                    ],
                    names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return whole.mapInArrow(project, ddl)
