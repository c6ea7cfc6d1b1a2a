"""The scalable operators equal brute-force computations on small random inputs with ties and NULLs."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from riskframe.operators import metrics, ordering, preparation, profiling, sampling


def _u(prefix: str, key: int) -> float:
    return int(hashlib.md5(f"{prefix}{key}".encode()).hexdigest()[:8], 16) / 2**32


def test_hash_positions_equal_a_full_sort(spark):
    keys = list(range(1000, 1600))
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(5)
    got = {r["k"]: r["pos"] for r in ordering.hash_positions(df, "k", "fold:1001:", buckets=16).collect()}
    expected = sorted(keys, key=lambda k: (_u("fold:1001:", k), k))
    assert [got[k] for k in expected] == list(range(len(keys)))


def test_folds_and_split_sizes(spark):
    df = spark.createDataFrame([(k, k % 3) for k in range(1001)], "k long, y int")
    folds = [r["c"] for r in preparation.assign_folds(df, "k", 7).groupBy("fold").agg(F.count(F.lit(1)).alias("c")).collect()]
    assert len(folds) == 7 and max(folds) - min(folds) <= 1 and sum(folds) == 1001
    split = preparation.split_train_test(df, "k", 0.2)
    assert split.filter("split = 'test'").count() == math.ceil(0.2 * 1001)


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    total = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_exact_auc_matches_pairwise_definition(spark):
    rng = np.random.default_rng(5)
    scores = np.round(rng.random(800), 2)
    labels = (rng.random(800) < scores * 0.6).astype(int)
    groups = rng.integers(0, 3, 800)
    rows = [(int(g), float(s), int(y)) for g, s, y in zip(groups, scores, labels)] + [(9, 0.5, 1)]
    df = spark.createDataFrame(rows, "g int, s double, y int").repartition(4)
    out = {r["g"]: r["auc"] for r in metrics.exact_auc(df, "s", "y", ["g"], buckets=8).collect()}
    for g in range(3):
        m = groups == g
        assert out[g] == pytest.approx(_brute_auc(scores[m], labels[m]), rel=1e-12)
    assert out[9] is None


def test_threshold_sweep_matches_per_threshold_counts(spark):
    rng = np.random.default_rng(7)
    scores = np.round(rng.random(500) * 1.2, 3)
    labels = rng.integers(0, 2, 500)
    df = spark.createDataFrame([(float(s), int(y)) for s, y in zip(scores, labels)], "s double, y int")
    out = {round(r["threshold"], 2): r for r in metrics.threshold_sweep(df, "s", "y").collect()}
    for k in range(10, 100):
        t = k / 100
        pred = np.array([round(s * 1000) >= k * 10 for s in scores])
        assert out[t]["tp"] == int(((labels == 1) & pred).sum())
        assert out[t]["fp"] == int(((labels == 0) & pred).sum())
        assert out[t]["tn"] + out[t]["fp"] == int((labels == 0).sum())


def test_nearest_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(11)
    pts = rng.random((300, 2))
    pts[10:20] = pts[5]  # a cluster of identical points
    pts = np.round(pts, 3)
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "id long, a double, b double")
    got = {r["id"]: [n["id"] for n in r["neighbours"]] for r in sampling.nearest_neighbours(df, "id", ["a", "b"], 5).collect()}
    for i in range(len(pts)):
        d = np.sqrt(((pts - pts[i]) ** 2).sum(axis=1))
        order = sorted((d[j], j) for j in range(len(pts)) if j != i)
        assert got[i] == [j for _, j in order[:5]], i


def test_smote_rows_lie_on_segments(spark):
    rng = np.random.default_rng(13)
    rows = [(i, int(i % 5 == 0), float(rng.random()), float(rng.random())) for i in range(200)]
    rows.append((999, 1, None, 0.5))  # an incomplete row is ignored
    df = spark.createDataFrame(rows, "k long, y int, a double, b double")
    synth = sampling.smote(df, "k", "y", ["a", "b"], minority=1, k=5, seed=42).collect()
    assert len(synth) == 160 - 40
    by_id = {r[0]: (r[2], r[3]) for r in rows if r[2] is not None}
    for s in synth:
        base, nb = np.array(by_id[s["base_id"]]), np.array(by_id[s["neighbour_id"]])
        assert 0 <= s["u"] < 1
        assert np.allclose([s["a"], s["b"]], base + s["u"] * (nb - base))
    again = sampling.smote(df, "k", "y", ["a", "b"], minority=1, k=5, seed=42).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, synth))


def _vectors(spark, at, labels):
    return spark.createDataFrame([(i, int(y), Vectors.dense(v)) for i, (v, y) in enumerate(zip(at, labels))], ["k", "y", "features"])


@pytest.mark.parametrize("strategy, expected", [(1.0, 180), (0.5, 60), ({1: 100}, 40), (0.1, 0)])
def test_smote_in_many_dimensions(spark, strategy, expected):
    at = np.random.default_rng(23).normal(size=(300, 7))
    df = _vectors(spark, at, np.arange(300) % 5 == 0)
    synth = sampling.smote_vectors(df, "k", "y", strategy=strategy).collect()
    assert len(synth) == expected
    minority = np.arange(0, 300, 5)
    for s in synth:
        base, other = at[s["base_id"]], at[s["neighbour_id"]]
        nearer = (np.linalg.norm(at[minority] - base, axis=1) < np.linalg.norm(other - base) - 1e-9).sum()
        assert 1 <= nearer <= 5 and np.allclose(s["features"], base + s["u"] * (other - base))


def test_near_neighbours_of_many_points(spark):
    rng = np.random.default_rng(29)
    at = rng.normal(size=(3000, 3))
    at[:1000] = at[0]  # a third of all points are equal
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(at)], "k long, at array<double>")
    got = {r["k"]: r["neighbours"] for r in sampling.near_neighbours(df, "k", "at").collect()}
    assert len(got) == 3000 and all(len({n["id"] for n in v} - {k}) == 5 for k, v in got.items())
    found = []
    for i in range(1000, 3000, 20):
        nearest = np.sort(np.linalg.norm(at - at[i], axis=1))[5]
        found.append(np.mean([n["dist"] <= nearest + 1e-9 for n in got[i]]))
    assert np.mean(found) > 0.9


def test_density_matches_numpy(spark):
    rng = np.random.default_rng(17)
    x = np.round(rng.normal(40, 10, 400), 1)
    df = spark.createDataFrame([(float(v), 1) for v in x], "age double, g int")
    out = sorted(profiling.gaussian_density(df, "age", "g", 200).collect(), key=lambda r: r["point"])
    n, s = len(x), x.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
    dens = np.exp(-(((grid[:, None] - x[None, :]) / h) ** 2) / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert np.allclose([r["density"] for r in out], dens, rtol=1e-9)


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(19)
    x = np.round(rng.random(1000) * 50 + 20, 2)
    df = spark.createDataFrame([(float(v),) for v in x], "age double")
    out = sorted(profiling.equal_width_histogram(df, "age", 25).collect(), key=lambda r: r["bin"])
    counts, _ = np.histogram(x, bins=25)
    assert [r["rows"] for r in out] == counts.tolist()


def test_nearest_neighbours_in_a_dense_cluster(spark):
    rng = np.random.default_rng(23)
    spread = rng.random((150, 2))
    cluster = 0.5 + rng.random((150, 2)) * 1e-3  # half the points, distinct, in a tiny square
    pts = np.round(np.vstack([spread, cluster]), 7)
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "id long, a double, b double")
    got = {r["id"]: [n["id"] for n in r["neighbours"]] for r in sampling.nearest_neighbours(df, "id", ["a", "b"], 5).collect()}
    for i in range(len(pts)):
        d = np.sqrt(((pts - pts[i]) ** 2).sum(axis=1))
        order = sorted((d[j], j) for j in range(len(pts)) if j != i)
        assert got[i] == [j for _, j in order[:5]], i


def test_population_stability_index(spark):
    expected = [("f", "expected", float(v)) for v in range(1000)]
    same = [("f", "actual", float(v)) for v in range(1000)]
    shifted = [("g", "expected", float(v)) for v in range(1000)] + [("g", "actual", float(v)) for v in range(100)]
    df = spark.createDataFrame(expected + same + shifted, "feature string, population string, value double")
    out = {r["feature"]: r["psi"] for r in metrics.population_stability_index(df, "feature", "population", "value").collect()}
    assert out["f"] == pytest.approx(0.0, abs=1e-12)
    floor = metrics.EMPTY_BIN_SHARE
    want = (1 - 0.1) * math.log(1 / 0.1) + 9 * (floor - 0.1) * math.log(floor / 0.1)
    assert out["g"] == pytest.approx(want, rel=1e-9)


def test_stratified_folds_keep_the_class_ratio(spark):
    df = spark.createDataFrame([(k, int(k % 10 == 0)) for k in range(700)], "k long, y int")
    folds = preparation.assign_folds(df, "k", 7, stratify_by="y")
    per = {(r["fold"], r["y"]): r["c"] for r in folds.groupBy("fold", "y").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert all(per[(f, 1)] == 10 and per[(f, 0)] == 90 for f in range(1, 8))


def test_undersample_to_counts_per_class(spark):
    df = spark.createDataFrame([(k, k % 3) for k in range(300)], "k long, y int")
    out = sampling.undersample(df, "k", "y", {0: 10, 1: 500})
    counts = {r["y"]: r["c"] for r in out.groupBy("y").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert counts == {0: 10, 1: 100, 2: 100}
    kept = {r["k"] for r in out.filter("y = 0").collect()}
    expected = sorted((k for k in range(300) if k % 3 == 0), key=lambda k: (_u("under:42:", k), k))[:10]
    assert kept == set(expected)


@pytest.mark.parametrize("shape", ["together", "level", "upright", "cross", "one place"])
def test_nearest_neighbours_of_features_that_move_together(spark, shape):
    rng = np.random.default_rng(8)
    a, b = np.round(rng.exponential(size=(2, 900)), 3)
    x, y = {"together": (a, a), "level": (a, 0 * a), "upright": (0 * a, a), "cross": (a * (b > 1), a * (b <= 1)), "one place": (0 * a, 0 * a)}[shape]
    df = spark.createDataFrame([(i, float(x[i]), float(y[i])) for i in range(900)], "id long, a double, b double")
    got = {r["id"]: [n["id"] for n in r["neighbours"]] for r in sampling.nearest_neighbours(df, "id", ["a", "b"], 5).collect()}
    for i in range(900):
        dist = np.sqrt((x - x[i]) ** 2 + (y - y[i]) ** 2)
        assert got[i] == [j for j in np.lexsort((np.arange(900), dist)) if j != i][:5]
