"""Model preparation: imputation, scaling, splits and folds.

Fits are aggregations whose results are sized by the number of columns;
applying them is a projection, so the same fitted values serve batch and
streaming frames.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import one_row_to_long, quoted, stack_columns
from riskframe.operators.ordering import hash_positions
from riskframe.operators.quantiles import exact_quantiles_with_empty

SPLIT_SALT = "split:42:"
FOLD_SALT = "fold:1001:"


def fit_fill_values(df: DataFrame, columns: Sequence[str],
                    strategies: Sequence[str] = ("mean", "median", "most_frequent", "constant")) -> DataFrame:
    """Per column over its non-null values: mean, median (linear), most frequent (smallest on ties), constant 0.

    A column without values gets 0 in all four. Only the requested strategies
    are computed; the others are NULL.
    """
    columns = list(columns)
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    long = stack_columns(df, [], columns, "column_name", "value", "double").filter(F.col("value").isNotNull())
    out = names
    if "mean" in strategies:
        out = out.join(long.groupBy("column_name").agg(F.avg("value").alias("mean")), "column_name", "left")
    if "median" in strategies:
        medians = exact_quantiles_with_empty(long, names, "column_name", "value", [0.5]).select(
            "column_name", F.col("q0").alias("median")
        )
        out = out.join(medians, "column_name", "left")
    if "most_frequent" in strategies:
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
        modes = counts.groupBy("column_name").agg(
            F.max_by("value", F.struct(F.col("c"), -F.col("value"))).alias("most_frequent")
        )
        out = out.join(modes, "column_name", "left")
    zero = F.lit(0.0)
    cols = [F.col("column_name")]
    for s in ("mean", "median", "most_frequent"):
        cols.append(F.coalesce(s, zero).alias(s) if s in strategies else F.lit(None).cast("double").alias(s))
    cols.append(zero.alias("constant"))
    return out.select(*cols)


def collect_fill_values(fills: DataFrame, strategy: str = "median") -> dict[str, float]:
    if strategy not in ("mean", "median", "most_frequent", "constant"):
        raise ValueError(f"unknown imputation strategy {strategy!r}")
    return {r["column_name"]: float(r[strategy]) for r in fills.select("column_name", strategy).collect()}


def apply_fill_values(df: DataFrame, fills: Mapping[str, float]) -> DataFrame:
    """Replace NULLs by the fill value of their column; nothing else changes."""
    return df.select(*[F.coalesce(F.col(c), F.lit(fills[c])).alias(c) if c in fills else F.col(c) for c in df.columns])


def fit_scaling(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: mean m and population std s over non-null values; s = 0 or no values gives scale 1 (m = 0 if empty)."""
    aggs = []
    for c in columns:
        v = f"CAST({quoted(c)} AS DOUBLE)"
        aggs += [f"avg({v}) AS {quoted(c + '__mean')}", f"stddev_pop({v}) AS {quoted(c + '__std')}"]
    long = one_row_to_long(df.selectExpr(*aggs), columns, ["mean", "std"])
    return long.select(
        "column_name",
        F.coalesce("mean", F.lit(0.0)).alias("mean"),
        F.when(F.col("std").isNull() | (F.col("std") == 0), F.lit(1.0)).otherwise(F.col("std")).alias("scale"),
    )


def collect_scaling(scaling: DataFrame) -> dict[str, tuple[float, float]]:
    return {r["column_name"]: (float(r["mean"]), float(r["scale"])) for r in scaling.collect()}


def apply_scaling(df: DataFrame, scaling: Mapping[str, tuple[float, float]]) -> DataFrame:
    """(x - m) / s per fitted column; NULL stays NULL."""
    cols = []
    for c in df.columns:
        if c in scaling:
            m, s = scaling[c]
            cols.append(((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def split_train_test(df: DataFrame, key: str, test_fraction: float = 0.2, salt: str = SPLIT_SALT) -> DataFrame:
    """Add split: the ceil(fraction * n) rows first in seeded-hash order are 'test', the rest 'train'."""
    n = df.count()
    n_test = math.ceil(test_fraction * n - 1e-9)
    ranked = hash_positions(df, key, salt, rows=n)
    return ranked.withColumn("split", F.when(F.col("pos") < n_test, F.lit("test")).otherwise(F.lit("train"))).drop("pos")


def assign_folds(df: DataFrame, key: str, k: int = 7, salt: str = FOLD_SALT, stratify_by: str | None = None) -> DataFrame:
    """Add fold (1..k): position in seeded-hash order modulo k, so fold sizes differ by at most one.

    With ``stratify_by`` (a label column) positions are taken within each
    class, so every fold keeps the class ratio (each class's count per fold
    differs by at most one).
    """
    groups = [stratify_by] if stratify_by else []
    ranked = hash_positions(df, key, salt, group_cols=groups)
    return ranked.withColumn("fold", (F.col("pos") % k + 1).cast("int")).drop("pos")
