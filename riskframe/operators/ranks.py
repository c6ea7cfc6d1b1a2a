"""Exact ranks and quantiles within groups of any size.

The distinct values of all groups are sorted as one table in parts of even size, so a group
that holds a large share of the rows is spread over many tasks. Each part counts its own
rows, and the few sums per group and part tell how many rows lie in earlier parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import written


def ranked_values(df: DataFrame, groups: Sequence[str], value: str, counted: Column | None = None) -> DataFrame:
    """One row per group and distinct value: ``n`` rows have it and ``below`` rows of the group have a lower one.

    Only rows where ``counted`` is true add to the counts, so values from outside can be
    ranked among those of a group. Rows with a NULL or NaN value, or a NULL group, are left out.
    """
    groups = list(groups)
    known = df.where(" AND ".join(f"`{c}` IS NOT NULL" for c in [*groups, value])).where(~F.isnan(value))
    values = known.groupBy(*groups, value).agg(F.count_if(F.lit(True) if counted is None else counted).alias("n"))
    ordered = written(df.sparkSession, values.repartitionByRange(*groups, value).withColumn("_part", F.spark_partition_id()), "ranked_values")
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(*groups, "_part").agg(F.sum("n").alias("_n")).select(*groups, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    lower = Window.partitionBy(*groups, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    inside = ordered.withColumn("below", F.coalesce(F.sum("n").over(lower), F.lit(0)))
    return inside.join(parts, [*groups, "_part"]).select(*groups, value, "n", (F.col("below") + F.col("_before")).alias("below"))


def value_at(rank: Column, value: str) -> Column:
    """Aggregate over :func:`ranked_values`: the value at a 0-based rank of the group in ascending order."""
    return F.min(F.when((F.col("below") <= rank) & (rank < F.col("below") + F.col("n")), F.col(value)))
