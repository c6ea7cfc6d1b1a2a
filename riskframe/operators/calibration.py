"""Isotonic calibration: scores of any scale turned into probabilities that never fall as the score rises."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import written

STEPS = "group string, start double, positives bigint, n bigint"


def _pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge neighbouring steps of a group until their rates rise; the rows arrive sorted by group and start."""
    steps: list[tuple] = []
    for batch in batches:
        for group, start, positives, n in batch.itertuples(index=False, name=None):
            if steps and steps[-1][0] != group:
                yield pd.DataFrame(steps, columns=batch.columns)
                steps = []
            while steps and steps[-1][2] * n >= positives * steps[-1][3]:
                _, start, before, rows = steps.pop()
                positives, n = positives + before, n + rows
            steps.append((group, start, positives, n))
    if steps:
        yield pd.DataFrame(steps, columns=["group", "start", "positives", "n"])


def fit_isotonic(df: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """The non-decreasing step function of the score with the least squared difference from a 0/1 label, per group.

    Returns ``group``, ``start`` (the lowest score of the step) and ``value``. Rows with a NULL
    or NaN score or a NULL label are left out. Merging neighbours gives the same steps in any
    order, so sorted ranges of scores are merged in parallel first, and each group once more
    over what is left. Steps have different rates of whole numbers, so n rows leave at most
    about n^(2/3) of them in a range, and far fewer where the label follows the score.
    """
    known = df.where(F.col(score).isNotNull() & ~F.isnan(score) & F.col(label).isNotNull())
    scores = known.groupBy(F.col(group).alias("group"), F.col(score).alias("start")).agg(
        F.sum(F.col(label).cast("bigint")).alias("positives"), F.count(F.lit(1)).alias("n"))
    ranges = scores.repartitionByRange("group", "start").sortWithinPartitions("group", "start").mapInPandas(_pool, STEPS)
    steps = ranges.repartition("group").sortWithinPartitions("group", "start").mapInPandas(_pool, STEPS)
    return steps.select("group", "start", (F.col("positives") / F.col("n")).alias("value"))


def apply_isotonic(df: DataFrame, steps: DataFrame, group: str, score: str, key: str, output: str) -> DataFrame:
    """Add ``output``: the value of the last step that starts at or below the score, or of the first step if none does.

    It is NULL for groups without steps. Rows and steps are sorted together in ranges of even
    size, also where one group or one score holds most rows; as steps only rise, the value is
    the highest one met so far. Needs scores that are neither NULL nor NaN, and a ``key`` that
    is not NULL.
    """
    rows = df.select(F.struct(*df.columns).alias("row"), F.col(group).alias("group"), F.col(score).alias("at"), F.col(key).alias("key"))
    both = rows.unionByName(steps.select("group", F.col("start").alias("at"), "value"), allowMissingColumns=True)
    ordered = written(df.sparkSession, both.repartitionByRange("group", "at", "key").withColumn("part", F.spark_partition_id()), "isotonic_values")
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("group", "part").agg(F.max("value").alias("highest"), F.min("value").alias("lowest")).select(
        "group", "part", F.max("highest").over(earlier).alias("before"), F.min("lowest").over(Window.partitionBy("group")).alias("lowest"))
    so_far = Window.partitionBy("group", "part").orderBy("at", F.col("key").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valued = ordered.withColumn("inside", F.max("value").over(so_far)).where("row IS NOT NULL").join(parts, ["group", "part"])
    return valued.select("row.*", F.coalesce(F.greatest("inside", "before"), "lowest").alias(output))
