"""Global positions in seeded-hash order, computed without a single-partition sort.

Splits, folds and samples are defined by the order of u(salt, key), a uniform
draw from the key, ties broken by the key. A window over the whole table would
pull every row into one task. Instead the unit interval is cut into equal
buckets - balanced, because u is uniform - and:

1. rows are counted per bucket (a small table);
2. each bucket's offset is the count of all earlier buckets (a window over at
   most ``buckets`` rows per group, broadcast back);
3. rows are numbered inside their bucket and the offset is added.

The result depends only on the set of keys, never on partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import uniform_hash

DEFAULT_BUCKETS = 1024
# Rows a bucket should hold at most when the bucket count is sized from the data.
ROWS_PER_BUCKET = 2_000_000


def hash_positions(
    df: DataFrame,
    key: str,
    salt: str,
    group_cols: Sequence[str] = (),
    buckets: int | None = None,
    pos_col: str = "pos",
    rows: int | None = None,
) -> DataFrame:
    """Add ``pos_col``: the 0-based position of each row in (u(salt, key), key) order within its group.

    Without an explicit bucket count, it grows with the row count (``rows`` if
    known, else counted) so that no bucket holds more than ROWS_PER_BUCKET rows.
    """
    g = list(group_cols)
    if buckets is None:
        n = rows if rows is not None else df.count()
        buckets = max(DEFAULT_BUCKETS, -(-n // ROWS_PER_BUCKET))
    u = uniform_hash(salt, F.col(key))
    d = df.withColumn("_u", u).withColumn("_b", F.least(F.floor(F.col("_u") * buckets), F.lit(buckets - 1)).cast("int"))
    counts = d.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).select(*g, "_b", "_off")
    d = d.join(F.broadcast(offsets), [*g, "_b"])
    w = Window.partitionBy(*g, "_b").orderBy("_u", key)
    d = d.withColumn(pos_col, F.col("_off") + F.row_number().over(w) - 1)
    return d.select(*df.columns, pos_col)
