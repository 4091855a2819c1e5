"""Clustering and whitening of made-up vectors against plain versions."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from kvshift.llm import centroids as ce
from kvshift.llm.spectra import Spectrum
from kvshift.llm.whitening import whiten_vectors


def made_up_vectors(seed=3, n=400):
    rng = np.random.default_rng(seed)
    near = rng.normal(0, 1, (7, 64))
    rows = [(i, (near[rng.integers(7)] + rng.normal(0, 0.3, 64)).astype("float32").tolist()) for i in range(n)]
    rows += [(n + i, rows[5][1]) for i in range(20)]  # repeated vectors
    rows += [(900, None), (901, [1.0]), (902, [float("nan")] * 64), (903, [None] + [0.0] * 63), (904, [float("inf")] + [0.0] * 63), (905, [])]
    return rows


def brute_clusters(rows, k, rounds):
    x = {i: [int(np.floor(256 * float(c))) for c in v] for i, v in rows if v and len(v) == 64 and None not in v and np.isfinite(v).all()}
    starts = sorted(x, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    centres = [x[i] for i in starts]
    square = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b))
    for step in range(rounds + 1):
        place = {i: min((square(v, c), j) for j, c in enumerate(centres)) for i, v in x.items()}
        if step < rounds:
            for j in range(len(centres)):
                members = [x[i] for i, (_, c) in place.items() if c == j]
                if members:
                    centres[j] = [sum(col) // len(members) for col in zip(*members)]
    return {i: (j, d, hashlib.sha256(",".join(map(str, centres[j])).encode()).hexdigest()) for i, (d, j) in place.items()}


@pytest.mark.parametrize("k", [1, 9, 500])
def test_clusters_equal_plain_assignment(spark, k):
    rows = made_up_vectors(n=120)
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("x", F.lit("a name used inside"))
    got = ce.cluster_vectors(df, F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256), k=k, rounds=2).collect()
    want = brute_clusters(rows, k, 2)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in got} == want
    assert {r.inertia for r in got} == {sum(d for _, d, _ in want.values())}
    for r in got:
        assert r.cluster_inertia == sum(d for c, d, _ in want.values() if c == r.cluster)


def test_bounds_never_exceed_distances_and_rule_out_most():
    rng = np.random.default_rng(1)
    middle = rng.integers(-300, 300, (12, 64))
    x = middle[rng.integers(12, size=500)] + rng.integers(-20, 20, (500, 64))
    pivots = ce._pivots(middle)
    away = np.sqrt(np.stack([ce._squares(x, p) for p in pivots], 1).astype(float))
    exact = np.stack([ce._squares(x, c) for c in middle], 1)
    bounds = ce.pivot_bounds(away, middle, pivots)
    assert (bounds**2 <= exact).all()
    assert (bounds**2 > exact.min(1)[:, None]).mean() > 0.5


def test_no_vectors_give_no_rows(spark):
    empty = spark.createDataFrame([(1, None)], "vec_id bigint, embedding array<float>")
    assert ce.cluster_vectors(empty, F.col("vec_id")).collect() == []


def scatter(x):
    return (x - x.mean(0)).T @ (x - x.mean(0))


@pytest.mark.parametrize("kind", ["spread", "repeated", "flat", "one", "tiny gaps"])
def test_spectra_follow_blocks_and_merge(kind):
    rng = np.random.default_rng(2)
    x = rng.normal(0, 1, (300, 12)) * np.geomspace(1e-3, 1e3, 12) + 50
    if kind == "repeated":
        x = np.repeat(np.eye(12)[:5], 60, 0)
    elif kind == "flat":
        x[:, 3:] = 7.0
    elif kind == "one":
        x = x[:1]
    elif kind == "tiny gaps":
        x = np.concatenate([np.eye(12), -np.eye(12)]) * (1 + 1e-12 * rng.random((24, 12)))
    halves = []
    for half in (x[::2], x[1::2]):
        halves.append(Spectrum.empty(12))
        for low in range(0, len(half), 7):
            halves[-1].add(half[low : low + 7])
    halves[0].merge(halves[1])
    got, want = halves[0], scatter(x)
    size = max(np.abs(want).max(), 1e-300)
    assert got.n == len(x) and np.allclose(got.mean, x.mean(0))
    assert np.abs(got.vectors.T @ got.vectors - np.eye(12)).max() < 1e-11
    assert np.abs(got.vectors * got.values @ got.vectors.T - want).max() <= 1e-11 * size


def brute_whitening(rows, components):
    x = {i: np.floor(64 * np.array(v, float)).astype(int) + 1_000_000 for i, v in rows if v and len(v) == 64 and None not in v and np.isfinite(v).all()}
    fit = np.array(sorted({tuple(v) for v in x.values()}))
    n, total = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(scatter(fit) / n)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    deviation = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, total)) for i, v in x.items()}
    return n, deviation, {i: (v - total / n) @ vectors / np.sqrt(values) for i, v in x.items()}, values / np.trace(scatter(fit) / n)


def test_whitened_vectors_equal_a_plain_decomposition(spark):
    rows = made_up_vectors(n=300)
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("x", F.lit(1)).repartition(40)
    got = whiten_vectors(df).collect()
    n, deviation, whitened, explained = brute_whitening(rows, 16)
    assert len(got) == 16 * len(whitened)
    signs = {}
    for r in got:
        want = whitened[r.vec_id][r.component - 1]
        sign = signs.setdefault(r.component, np.sign(want * r.whitened)) if abs(want) > 1e-3 else 1
        assert abs(sign * r.whitened - want) < 1e-7 or abs(want) <= 1e-3
        assert (r.n, r.deviation) == (n, deviation[r.vec_id])
        assert abs(r.explained - explained[r.component - 1]) < 1e-9 and r.identity_error < 1e-9


def test_constant_or_missing_vectors_cannot_be_whitened(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect() == []
    line = [(i, [float(i), 1.0]) for i in range(5)]
    got = whiten_vectors(spark.createDataFrame(line, "vec_id bigint, embedding array<float>")).collect()
    assert {r.component for r in got} == {1} and len(got) == 5
