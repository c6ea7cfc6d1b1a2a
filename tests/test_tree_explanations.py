"""Tree explanations equal brute-force Shapley values and add up to the model output."""

from __future__ import annotations

import itertools
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskframe.operators import explain


def _tree(nodes):
    """nodes: list of (left, right, feature, threshold, value, cover)."""
    cols = list(zip(*nodes))
    return explain.Tree(
        np.array(cols[0]), np.array(cols[1]), np.array(cols[2]), np.array(cols[3], dtype=float),
        [None] * len(nodes), np.array(cols[4], dtype=float), np.array(cols[5], dtype=float),
    )


def _value(tree, x, known, j=0):
    if tree.left[j] < 0:
        return tree.value[j]
    if tree.feature[j] in known:
        child = tree.left[j] if x[tree.feature[j]] <= tree.threshold[j] else tree.right[j]
        return _value(tree, x, known, child)
    l, r = tree.left[j], tree.right[j]
    return (tree.cover[l] * _value(tree, x, known, l) + tree.cover[r] * _value(tree, x, known, r)) / tree.cover[j]


def _brute_shapley(tree, x, m):
    phi = np.zeros(m)
    for i in range(m):
        others = [k for k in range(m) if k != i]
        for size in range(m):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                phi[i] += w * (_value(tree, x, set(s) | {i}) - _value(tree, x, set(s)))
    return phi


TREES = [
    # depth two, two features
    [(1, 2, 0, 0.5, 0, 10), (3, 4, 1, 0.5, 0, 6), (-1, -1, 0, 0, 3.0, 4), (-1, -1, 0, 0, 1.0, 2), (-1, -1, 0, 0, -2.0, 4)],
    # the same feature split twice on one path, and a third feature
    [(1, 2, 0, 0.0, 0, 20), (3, 4, 0, -1.0, 0, 12), (5, 6, 2, 0.3, 0, 8), (-1, -1, 0, 0, 0.5, 5),
     (-1, -1, 0, 0, 1.5, 7), (-1, -1, 0, 0, -1.0, 3), (-1, -1, 0, 0, 4.0, 5)],
]


@pytest.mark.parametrize("nodes", TREES)
def test_tree_shap_equals_brute_force(nodes):
    tree = _tree(nodes)
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(20, 3))
    for x, got in zip(rows, explain.tree_shap(tree, rows, 3)):
        assert np.allclose(got, _brute_shapley(tree, x, 3), atol=1e-12)
        assert got.sum() + explain.expected_value(tree) == pytest.approx(_value(tree, x, {0, 1, 2}))


def test_tree_shap_with_categories_and_missing_values():
    tree = _tree(TREES[0])
    tree.categories[0] = {0.0, 2.0}
    rows = np.array([[0.0, 0.1, 0.0], [1.0, 0.1, 0.0], [2.0, np.nan, 0.0], [np.nan, 0.9, 0.0]])
    outputs = [1.0, 3.0, -2.0, 3.0]
    assert np.allclose(explain.tree_shap(tree, rows, 3).sum(axis=1) + explain.expected_value(tree), outputs)
    assert explain.tree_shap(tree, rows[:0], 3).shape == (0, 3)


def test_deep_trees_add_up():
    """A chain of 12 features, one split each: more than a few points of integration are needed."""
    depth = 12
    chain = []
    for i in range(depth):
        chain.append((2 * i + 1, 2 * i + 2, i, 0.0, 0, 2.0 * (depth - i) + 1))
        chain.append((-1, -1, 0, 0, float(i * i), 2.0))
    chain.append((-1, -1, 0, 0, -5.0, 1.0))
    tree = _tree(chain)
    rows = np.random.default_rng(3).normal(size=(50, depth))
    got = explain.tree_shap(tree, rows, depth)
    for x, phi in zip(rows, got):
        assert phi.sum() + explain.expected_value(tree) == pytest.approx(_value(tree, x, set(range(depth))))
    assert np.allclose(got[0], _brute_shapley(tree, rows[0], depth))


@pytest.mark.parametrize("kind", ["boosted", "forest"])
def test_ensemble_explanations_add_up(spark, kind):
    rng = np.random.default_rng(2)
    rows = [(float(a), float(b), float(c), int(a + 0.5 * b + rng.normal() > 0)) for a, b, c in rng.normal(size=(300, 3))]
    df = spark.createDataFrame(rows, "a double, b double, c double, label int")
    data = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    est = GBTClassifier(maxIter=8, maxDepth=3, seed=1) if kind == "boosted" else RandomForestClassifier(numTrees=6, maxDepth=3, seed=1)
    model = est.fit(data)
    trees, found = explain.read_trees(spark, model, os.path.join(tempfile.mkdtemp(prefix="riskframe-trees-"), "m"))
    assert found == kind
    weights = model.treeWeights if kind == "boosted" else [1.0] * len(trees)
    scale = explain.ensemble_scale(kind, weights, len(trees))
    scored = model.transform(data).select(
        F.array("a", "b", "c").alias("x"),
        (2 * vector_to_array("rawPrediction")[1] if kind == "boosted" else vector_to_array("probability")[1]).alias("out"),
    )
    out = explain.explain_with_trees(scored, "x", trees, scale, 3).collect()
    for r in out:
        assert r["base_value"] + sum(r["shap_values"]) == pytest.approx(r["out"], abs=1e-9)
