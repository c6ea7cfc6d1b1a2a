"""Exact additive explanations (Shapley values) of tree-ensemble scores.

The trees of a fitted MLlib forest or boosted-tree model are read from the
model's saved node table (split feature, threshold, children, leaf value and
the training weight reaching each node). The node arrays are small - sized by
the model, not the data - and are broadcast to the tasks, where each Arrow
batch of rows is explained at once. The values are the path-dependent ones of
Lundberg, Erion and Lee (2018), "Consistent Individualized Feature Attribution
for Tree Ensembles"; each tree is walked once per batch. For every row, base value plus the sum of the feature
values equals the model output: the class-1 log-odds for boosted trees and
the class-1 probability for forests.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession


@dataclass
class Tree:
    """One decision tree as flat node arrays (child index -1 marks a leaf)."""

    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    categories: list
    value: np.ndarray
    cover: np.ndarray


def _leaf_paths(tree: Tree) -> list[tuple[float, dict[int, tuple[float, list[tuple[int, bool]]]]]]:
    """For every leaf its value and, per feature on the way to it, the share of training weight
    that follows this way and the splits that lead there (node, whether to the left)."""
    paths, waiting = [], [(0, {})]
    while waiting:
        node, met = waiting.pop()
        if tree.left[node] < 0:
            paths.append((float(tree.value[node]), met))
            continue
        feature = int(tree.feature[node])
        share, splits = met.get(feature, (1.0, []))
        for child, to_left in ((tree.left[node], True), (tree.right[node], False)):
            follows = share * float(tree.cover[child] / tree.cover[node])
            waiting.append((child, met | {feature: (follows, [*splits, (node, to_left)])}))
    return paths


def _sides(tree: Tree, rows: np.ndarray) -> dict[int, np.ndarray]:
    """For every split, which of the rows go to the left; a missing value goes to the right."""
    return {
        node: rows[:, tree.feature[node]] <= tree.threshold[node] if tree.categories[node] is None
        else np.isin(rows[:, tree.feature[node]], list(tree.categories[node]))
        for node in np.flatnonzero(tree.left >= 0)
    }


def tree_shap(tree: Tree, rows: np.ndarray, n_features: int) -> np.ndarray:
    """Shapley values of one tree's output for a batch of rows (path-dependent expectations).

    A leaf adds its value times a product with one factor per feature on its path: whether
    the row follows the path if the feature is known, the share of training weight that does
    if not. The Shapley weights of all sets of known features are the integral over t in
    (0, 1) of such a product with every factor mixed in proportion t. It is a polynomial in
    t, so a few Gauss-Legendre points give it exactly, for all rows at once.
    """
    phi = np.zeros((len(rows), n_features))
    left = _sides(tree, rows)
    for value, met in _leaf_paths(tree):
        if not met:
            continue
        points, weights = np.polynomial.legendre.leggauss(len(met) // 2 + 1)
        t = (points + 1) / 2
        known = [np.logical_and.reduce([left[node] == to_left for node, to_left in splits]).astype(float) for _, splits in met.values()]
        shares = [share for share, _ in met.values()]
        mixed = [np.outer(o, t) + z * (1 - t) for o, z in zip(known, shares)]
        # The product of all other factors, from those before and those after each feature.
        before = [np.ones((len(rows), len(t)))]
        for factor in mixed[:-1]:
            before.append(before[-1] * factor)
        after = np.ones((len(rows), len(t)))
        for i, feature in reversed(list(enumerate(met))):
            phi[:, feature] += value * (known[i] - shares[i]) * ((before[i] * after) @ (weights / 2))
            after = after * mixed[i]
    return phi


def expected_value(tree: Tree) -> float:
    """Training-weighted mean of the leaf values: the tree's output with no feature known."""
    leaves = tree.left < 0
    return float((tree.value[leaves] * tree.cover[leaves]).sum() / tree.cover[0])


def read_trees(spark: SparkSession, model, path: str) -> tuple[list[Tree], str]:
    """Save a fitted forest or boosted-tree classifier to the new folder ``path`` and read its trees back.

    Returns the trees and the kind ('boosted' or 'forest'). Leaf values are
    the regression output for boosted trees and the class-1 share for forests.
    """
    name = type(model).__name__
    if name.startswith("GBT"):
        kind = "boosted"
    elif name.startswith("RandomForest"):
        kind = "forest"
    else:
        raise ValueError(f"not a tree ensemble: {name}")
    model.save(path)
    nodes = spark.read.parquet(os.path.join(path, "data")).select("treeID", "nodeData.*").collect()
    by_tree: dict[int, list] = {}
    for r in nodes:
        by_tree.setdefault(r["treeID"], []).append(r)
    trees = []
    for tid in sorted(by_tree):
        rows = sorted(by_tree[tid], key=lambda r: r["id"])
        size = len(rows)
        left = np.full(size, -1)
        right = np.full(size, -1)
        feature = np.zeros(size, dtype=int)
        threshold = np.zeros(size)
        categories: list = [None] * size
        value = np.zeros(size)
        cover = np.zeros(size)
        for r in rows:
            i = r["id"]
            stats = list(r["impurityStats"] or [])
            if kind == "boosted":
                value[i] = r["prediction"]
                cover[i] = stats[0] if stats else float(r["rawCount"])
            else:
                total = sum(stats)
                value[i] = stats[1] / total if total > 0 and len(stats) > 1 else 0.0
                cover[i] = total if total > 0 else float(r["rawCount"])
            if r["leftChild"] >= 0:
                left[i], right[i] = r["leftChild"], r["rightChild"]
                split = r["split"]
                feature[i] = split["featureIndex"]
                if split["numCategories"] is not None and split["numCategories"] >= 0:
                    categories[i] = set(split["leftCategoriesOrThreshold"])
                else:
                    threshold[i] = split["leftCategoriesOrThreshold"][0]
        trees.append(Tree(left, right, feature, threshold, categories, value, cover))
    return trees, kind


def ensemble_scale(kind: str, weights: Sequence[float], n_trees: int) -> np.ndarray:
    """Per-tree factors that turn tree outputs into the explained model output."""
    if kind == "boosted":
        return 2.0 * np.asarray(weights, dtype=float)
    return np.full(n_trees, 1.0 / n_trees)


def explain_with_trees(df: DataFrame, input_col: str, trees: list[Tree], scale: np.ndarray, n_features: int) -> DataFrame:
    """Add base_value and shap_values (one per feature) for the vector in ``input_col`` (array of doubles).

    All columns of ``df`` are kept. The work runs in Arrow batches inside the
    tasks; only the trees travel to them, as one broadcast.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast((trees, scale, n_features))
    base = float(sum(s * expected_value(t) for s, t in zip(scale, trees)))

    def explain(batches):
        model_trees, factors, width = shared.value
        for pdf in batches:
            phi = np.zeros((len(pdf), width))
            if len(pdf):
                rows = np.stack(pdf[input_col].to_list()).astype(float)
                for f, t in zip(factors, model_trees):
                    phi += f * tree_shap(t, rows, width)
            out = pdf.copy()
            out["base_value"] = base
            out["shap_values"] = pd.Series(list(phi), index=pdf.index, dtype=object)
            yield out

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    schema += ", base_value double, shap_values array<double>"
    return df.mapInPandas(explain, schema)
