"""Rebalancing labelled rows: class weights, undersampling and SMOTE.

Membership is decided by seeded hashes of the key, so a sample is the same on
any cluster and after any executor loss.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import uniform_hash
from riskframe.operators.ordering import hash_positions
from riskframe.session import written

# Points compared with each other in the search over many dimensions, sorted orders that
# it goes through, and points that one of its tasks handles.
RUN_POINTS = 512
ORDERINGS = 8
POINTS_PER_TASK = 20_000
UNDER_SALT = "under:42:"
# Sub-groups a site of identical points is split into before its ids are listed.
SALTS = 64
# Pairs of points compared at a time within a task.
PAIRS_AT_ONCE = 2_000_000


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """(label, rows, weight = n / (2 * rows)) per class: weighted class totals are equal."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_n"))
    out = counts.crossJoin(F.broadcast(total))
    return out.select(label, "rows", (F.col("_n") / (2.0 * F.col("rows"))).alias("weight"))


def undersample(df: DataFrame, key: str, label: str, ratio: float | dict = 1.0, salt: str = UNDER_SALT) -> DataFrame:
    """Keep rows per class by seeded-hash order.

    With a number: all minority rows and the floor(n_min / ratio) majority
    rows first in seeded-hash order. With a dict {class: count}: that many
    rows of each named class (all of them if fewer), other classes whole.
    """
    counts = {r[label]: r["c"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("c")).collect()}
    if isinstance(ratio, dict):
        keep = {c: int(n) for c, n in ratio.items()}
    else:
        if len(counts) < 2:
            return df
        minority = min(counts, key=lambda v: (counts[v], v))
        keep = {c: math.floor(counts[minority] / ratio + 1e-9) for c in counts if c != minority}
    limit = F.lit(None).cast("long")
    for c, n in keep.items():
        limit = F.when(F.col(label) == F.lit(c), F.lit(n)).otherwise(limit)
    ranked = hash_positions(df, key, salt, group_cols=[label])
    return ranked.filter(limit.isNull() | (F.col("pos") < limit)).drop("pos")


def _ranges(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i the numbers first[i], first[i] + 1, ... (counts[i] of them), in one array, and the i of each."""
    of = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts) + first[of], of


def _wider_side(at: np.ndarray) -> int:
    return int(np.ptp(at[:, 1]) >= np.ptp(at[:, 0])) if len(at) else 0


def _search_areas(need: int, strips: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """For the sites of one strip: a radius that holds ``need`` of them, and the strips within it."""

    def run(sites: pd.DataFrame) -> pd.DataFrame:
        at = sites[["x", "y"]].to_numpy()
        side = _wider_side(at)
        at = at[np.lexsort((at[:, 1 - side], at[:, side]))]
        apart = np.full((len(at), 2 * (need - 1)), np.inf)
        for step in range(1, min(need, len(at))):
            dist = np.sqrt(((at[step:] - at[:-step]) ** 2).sum(axis=1))
            apart[step:, 2 * step - 2] = apart[:-step, 2 * step - 1] = dist
        # Slightly more, so that rounding loses no point on the edge.
        radius = np.sort(apart, axis=1)[:, need - 2] * (1 + 1e-9)
        first = np.searchsorted(ends, at[:, 0] - radius, "left")
        strip, of = _ranges(first, np.searchsorted(starts, at[:, 0] + radius, "right") - first)
        return pd.DataFrame({"strip": strips[strip], "x": at[of, 0], "y": at[of, 1], "radius": radius[of]})

    return run


def _nearest_in_strip(need: int):
    """The ``need`` nearest points of one strip within the radius of each site, by distance and id."""

    def run(sites: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        side = _wider_side(points[["x", "y"]].to_numpy())
        points = points.sort_values("xy"[side])
        at, ids = points[["x", "y"]].to_numpy(), points["id"].to_numpy()
        centre, radius = sites[["x", "y"]].to_numpy(), sites["radius"].to_numpy()
        low = np.searchsorted(at[:, side], centre[:, side] - radius, "left")
        counts = np.searchsorted(at[:, side], centre[:, side] + radius, "right") - low
        found = [pd.DataFrame({"x": [], "y": [], "dist": [], "id": ids[:0]})]
        for part in np.split(np.arange(len(sites)), np.flatnonzero(np.diff(np.cumsum(counts) // PAIRS_AT_ONCE)) + 1):
            other, of = _ranges(low[part], counts[part])
            of = part[of]
            dist = np.sqrt(((at[other] - centre[of]) ** 2).sum(axis=1))
            near = dist <= radius[of]
            other, of, dist = other[near], of[near], dist[near]
            order = np.lexsort((ids[other], dist, of))
            order = order[np.arange(len(order)) - np.searchsorted(of[order], of[order]) < need]
            found.append(pd.DataFrame({"x": centre[of[order], 0], "y": centre[of[order], 1], "dist": dist[order], "id": ids[other[order]]}))
        return pd.concat(found, ignore_index=True)

    return run


def nearest_neighbours(points: DataFrame, key: str, features: Sequence[str], k: int = 5) -> DataFrame:
    """Exact k nearest other points by Euclidean distance in two dimensions, ties by key (a whole number).

    Returns (key, neighbours) where neighbours is an array of up to k structs
    (dist, id) in order. Points are first collapsed into sites of identical
    coordinates (keeping the k+1 smallest ids of each), so repeated points do
    not multiply the work. The sites are cut into strips of equal count along the
    first feature, about sqrt(n / k) of them, and each strip is sorted along its wider
    side. Sites next to each other there give a radius that surely holds k others; only
    points within it are compared, in the strips that it reaches. So the strips stay
    balanced in dense clusters and where both features move together.
    """
    spark = points.sparkSession
    fx, fy = features
    pts = points.select(F.col(key).alias("id"), F.col(fx).cast("double").alias("x"), F.col(fy).cast("double").alias("y"))
    n = pts.count()
    if n < 2:
        return spark.createDataFrame([], f"{key} long, neighbours array<struct<dist:double,id:long>>")
    need = min(k + 1, n)

    # The k+1 smallest ids of each site, in two bounded steps: per (site, salt)
    # first, so that a site holding a large share of the rows is split over
    # many tasks and no list grows beyond SALTS * (k + 1) ids.
    salted = pts.withColumn("_s", F.pmod(F.xxhash64("id"), F.lit(SALTS)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy("x", "y", "_s").orderBy("id")))
    first = first.filter(F.col("_r") <= k + 1)
    sites = first.groupBy("x", "y").agg(F.slice(F.array_sort(F.collect_list("id")), 1, k + 1).alias("ids"))
    strips = max(1, math.isqrt(n // (k + 1)))
    sites = written(spark, sites.repartitionByRange(strips, "x", "y").withColumn("strip", F.spark_partition_id()), "neighbour_sites")

    bounds = sites.groupBy("strip").agg(F.min("x").alias("start"), F.max("x").alias("end")).orderBy("strip").toPandas()
    areas = sites.select("strip", "x", "y").groupBy("strip").applyInPandas(
        _search_areas(need, *[bounds[c].to_numpy() for c in ("strip", "start", "end")]), "strip int, x double, y double, radius double")
    members = sites.select("strip", "x", "y", F.explode("ids").alias("id"))
    kind = pts.schema["id"].dataType.simpleString()
    found = areas.groupBy("strip").cogroup(members.groupBy("strip")).applyInPandas(_nearest_in_strip(need), f"x double, y double, dist double, id {kind}")
    nearest = found.groupBy("x", "y").agg(F.slice(F.array_sort(F.collect_list(F.struct("dist", "id"))), 1, need).alias("nb"))

    per_point = pts.join(nearest, ["x", "y"])
    nb = F.filter(F.col("nb"), lambda s: s["id"] != F.col("id"))
    return per_point.select(F.col("id").alias(key), F.slice(nb, 1, k).alias("neighbours"))


def _placed(orderings: int, dimensions: int, bits: int, seed: int):
    """Emit every point once per ordering, with its cell (sides of random hyperplanes) and place along a line."""
    rng = np.random.default_rng(seed)
    planes = rng.normal(size=(orderings, dimensions, bits))
    lines = rng.normal(size=(orderings, dimensions))
    powers = 2 ** np.arange(bits, dtype=np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                at = np.stack(batch["at"].to_list())
                for i in range(orderings):
                    yield batch.assign(ordering=i, cell=(at @ planes[i] > 0) @ powers, place=at @ lines[i])

    return run


def _nearest_in_runs(k: int):
    """Compare points that follow each other in one ordering, RUN_POINTS or fewer at a time."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, points in batch.groupby("ordering", sort=False):
                ids, at = points["id"].to_numpy(), np.stack(points["at"].to_list())
                for part in np.array_split(np.arange(len(ids)), -(-len(ids) // RUN_POINTS)):
                    x, near = at[part], min(k, len(part) - 1)
                    if near < 1:
                        continue
                    squares = (x * x).sum(axis=1)
                    apart = squares[:, None] + squares[None, :] - 2 * x @ x.T
                    np.fill_diagonal(apart, np.inf)
                    nearest = np.argpartition(apart, near - 1, axis=1)[:, :near]
                    dist = np.sqrt(((x[nearest] - x[:, None, :]) ** 2).sum(axis=2))
                    yield pd.DataFrame({"id": np.repeat(ids[part], near), "other": ids[part][nearest].ravel(), "dist": dist.ravel()})

    return run


def near_neighbours(points: DataFrame, key: str, vector: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Up to k near other points by Euclidean distance, in any number of dimensions.

    An exact search compares nearly all points once there are many dimensions. Here
    the points are sorted ORDERINGS times, by the side of random hyperplanes on which
    they lie and then along a random line, and each is compared with those around it.
    So a dense cluster or many equal points cost no more than others. Up to
    RUN_POINTS points the result is exact; beyond, some neighbours are only near
    ones. ``vector`` is an array around zero, such as standardised features. Returns
    (key, neighbours) like ``nearest_neighbours``.
    """
    pts = points.select(F.col(key).alias("id"), F.col(vector).alias("at"))
    kind = pts.schema["id"].dataType.simpleString()
    n, first = pts.count(), pts.first()
    dimensions = len(first["at"]) if first else 1
    bits = min(30, max(1, math.ceil(math.log2(max(1, n) / RUN_POINTS))))
    placed = pts.mapInPandas(_placed(ORDERINGS, dimensions, bits, seed), f"id {kind}, at array<double>, ordering int, cell long, place double")
    order = ["ordering", "cell", "place", "id"]
    parts = -(-max(1, n) * ORDERINGS // POINTS_PER_TASK)
    runs = placed.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    found = runs.mapInPandas(_nearest_in_runs(k), f"id {kind}, other {kind}, dist double")
    near = F.array_sort(F.collect_set(F.struct("dist", F.col("other").alias("id"))))
    return found.groupBy(F.col("id").alias(key)).agg(F.slice(near, 1, k).alias("neighbours"))


def synthetic_rows(counts: dict, minority: int, strategy: float | dict) -> int:
    """Rows to add to the minority class.

    A number is the wanted ratio of the minority to all other rows; a dict {class: count}
    names the wanted number of rows. Never negative.
    """
    n1 = counts.get(minority, 0)
    if isinstance(strategy, dict):
        return max(int(strategy.get(minority, n1)) - n1, 0)
    return max(math.floor(strategy * sum(c for v, c in counts.items() if v != minority) + 1e-9) - n1, 0)


def _draws(bases: DataFrame, key: str, m: int, n: int, salt: str) -> DataFrame:
    """``m`` draws of a base row, one of its neighbours and a gap: (id, key, _nb, u).

    Draw j uses the base at position j mod n, so every one of the n bases gets
    floor(m / n) draws and the first m mod n bases one more. Draws come from a
    partitioned range joined to their base, so the work spreads over all tasks
    however few minority rows there are.
    """
    draws = bases.sparkSession.range(m).withColumn("_pos", F.col("id") % F.lit(n)).join(bases, "_pos")
    tag = F.col("id").cast("string")
    pick = F.floor(uniform_hash(f"{salt}nb:", tag) * F.size("neighbours")).cast("int")
    return draws.select("id", key, F.element_at("neighbours", pick + 1)["id"].alias("_nb"), uniform_hash(f"{salt}gap:", tag).alias("u"))


def smote_vectors(df: DataFrame, key: str, label: str, vector: str = "features", minority: int = 1, strategy: float | dict = 1.0,
                  k: int = 5, seed: int = 42) -> DataFrame:
    """Synthetic minority rows in any number of dimensions: (base_id, neighbour_id, u, ``vector`` as an array).

    ``vector`` is a column of MLlib vectors without missing values, standardised; ``strategy``
    is read by ``synthetic_rows``. Neighbours come from ``near_neighbours``, all else is as in ``smote``.
    """
    spark = df.sparkSession
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    m = synthetic_rows(counts, minority, strategy)
    if m == 0 or counts.get(minority, 0) < 2:
        kind = df.schema[key].dataType.simpleString()
        return spark.createDataFrame([], f"base_id {kind}, neighbour_id {kind}, u double, {vector} array<double>")
    points = written(spark, df.where(F.col(label) == F.lit(minority)).select(key, vector_to_array(vector).alias("at")), "smote_points")
    near = written(spark, near_neighbours(points, key, "at", k, seed), "smote_neighbours")
    n, salt = near.count(), f"smote:{seed}:"
    bases = hash_positions(near, key, salt, rows=n, pos_col="_pos")
    partner = points.select(F.col(key).alias("_nb"), F.col("at").alias("_to"))
    drawn = _draws(bases, key, m, n, salt).join(points, key).join(partner, "_nb")
    between = F.zip_with("at", "_to", lambda a, b: a + F.col("u") * (b - a))
    return drawn.select(F.col(key).alias("base_id"), F.col("_nb").alias("neighbour_id"), "u", between.alias(vector))


def smote(
    df: DataFrame,
    key: str,
    label: str,
    features: Sequence[str],
    minority: int = 1,
    k: int = 5,
    seed: int = 42,
    strategy: float | dict = 1.0,
) -> DataFrame:
    """Synthetic minority rows base + u * (neighbour - base) on two features, by default enough to match the majority count.

    Exactly ``synthetic_rows`` rows are produced. Each minority row in
    seeded-hash order receives floor(m / n1) rows, and the first m mod n1 one
    more; the neighbour (among the k nearest) and u come from seeded hashes of
    the draw number, so the output is repeatable for a seed.
    """
    salt = f"smote:{seed}:"
    rows = df.filter(F.col(label).isNotNull() & F.col(features[0]).isNotNull() & F.col(features[1]).isNotNull())
    counts = {r[label]: r["c"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("c")).collect()}
    n1 = counts.get(minority, 0)
    m = synthetic_rows(counts, minority, strategy)
    schema = f"base_id long, neighbour_id long, u double, {features[0]} double, {features[1]} double"
    if m == 0 or n1 < 2:
        return df.sparkSession.createDataFrame([], schema)
    mins = rows.filter(F.col(label) == F.lit(minority)).select(key, *features)
    nbrs = nearest_neighbours(mins, key, features, k)
    bases = hash_positions(mins, key, salt).join(nbrs, key).select(F.col("pos").alias("_pos"), key, "neighbours")
    partner = mins.select(F.col(key).alias("_nb"), *[F.col(f).alias(f"_n_{f}") for f in features])
    base_vals = mins.select(key, *features)
    out = _draws(bases, key, m, n1, salt).join(base_vals, key).join(partner, "_nb")
    vals = [(F.col(f) + F.col("u") * (F.col(f"_n_{f}") - F.col(f))).alias(f) for f in features]
    return out.select(F.col(key).alias("base_id"), F.col("_nb").alias("neighbour_id"), "u", *vals)
