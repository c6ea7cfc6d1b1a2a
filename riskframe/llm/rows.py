"""A number for every row of a table whose keys may repeat or be missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import written


def numbered(df: DataFrame, key: str, name: str, nulls_last: bool = False) -> DataFrame:
    """Add ``name``, which differs between all rows and follows the order of ``key``.

    Where every row has a key of its own, that is the key. Otherwise the rows are sorted,
    numbered and written to shared storage, so that a row keeps its number however often
    the table is read. Rows that repeat a key follow each other in no particular order.
    """
    if df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1 OR _key IS NULL").isEmpty():
        return df.withColumn(name, F.col(key))
    order = F.col(key).asc_nulls_last() if nulls_last else F.col(key).asc_nulls_first()
    # The place in the input spreads the rows of a very common key over several ranges.
    ordered = df.withColumn("_place", F.monotonically_increasing_id()).orderBy(order, "_place").drop("_place")
    return written(df.sparkSession, ordered.withColumn(name, F.monotonically_increasing_id()), "numbered_rows")
