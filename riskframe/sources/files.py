"""Readers for the loan files as the lender delivers them: headed CSV and a Latin-1 data dictionary.

The CSV readers use Spark's distributed CSV source (one task per file split),
never a single-machine parser. A declared schema is preferred: inference costs
an extra pass over the data and lets the type of a column change from one
delivery to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.functions.columns import nan_to_null


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A headed CSV file or folder, with the given schema or an inferred one; NaN becomes NULL."""
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE").option("nanValue", "NaN")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return nan_to_null(reader.csv(path))


def read_dictionary_csv(spark: SparkSession, path: str) -> DataFrame:
    """The data dictionary: an ISO-8859-1 CSV with an unnamed index column, Table, Row, Description and Special.

    Multi-line descriptions are kept whole, and the unnamed first column
    becomes ``row_num``.
    """
    df = (
        spark.read.option("header", True)
        .option("encoding", "ISO-8859-1")
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )
    first = df.columns[0]
    return df.withColumnRenamed(first, "row_num").withColumn("row_num", F.col("row_num").cast("bigint"))


def describe_table(dictionary: DataFrame, file: str) -> DataFrame:
    """Dictionary rows describing one raw file's columns (Row and Description copied unchanged)."""
    return dictionary.filter(F.col("Table") == F.lit(file)).select("row_num", "Row", "Description")
