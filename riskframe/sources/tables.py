"""Reading the raw loan tables.

Every table is one Parquet dataset named after the source file. Reads keep
Spark's lazy scan, so later projections and filters prune columns and push
predicates into the Parquet reader. NaN in floating-point columns is turned
into NULL on entry, because the source files write NaN for "missing" and Spark
orders NaN above every number and lets it poison ``avg``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import nan_to_null

APPLICATION_TRAIN = "application_train"
APPLICATION_TEST = "application_test"
BUREAU = "bureau"
BUREAU_BALANCE = "bureau_balance"
PREVIOUS_APPLICATION = "previous_application"
POS_CASH_BALANCE = "pos_cash_balance"
INSTALLMENTS_PAYMENTS = "installments_payments"
CREDIT_CARD_BALANCE = "credit_card_balance"
COLUMN_DESCRIPTIONS = "column_descriptions"
SCORING_REQUESTS = "scoring_requests"
TRAINING_SCORES = "training_scores"
SCORED_REQUESTS = "scored_requests"
EXPERIMENT_RUNS = "experiment_runs"
RUN_METRICS = "run_metrics"

# The loan tables, in the order the preparation job reads them.
LOAN_TABLES = [
    APPLICATION_TRAIN,
    APPLICATION_TEST,
    BUREAU,
    BUREAU_BALANCE,
    PREVIOUS_APPLICATION,
    POS_CASH_BALANCE,
    INSTALLMENTS_PAYMENTS,
    CREDIT_CARD_BALANCE,
]

ENTITY_KEY = "SK_ID_CURR"
LABEL = "TARGET"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table exactly as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table with NaN turned into NULL."""
    return nan_to_null(read_raw(spark, data_dir, name))


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled and unlabelled applications stacked by column name.

    The unlabelled file has no ``TARGET`` column, so its rows get NULL there.
    Column order follows the labelled file.
    """
    train = read_table(spark, data_dir, APPLICATION_TRAIN)
    test = read_table(spark, data_dir, APPLICATION_TEST)
    stacked = train.unionByName(test, allowMissingColumns=True)
    return stacked.select(*train.columns)


def labelled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications with a non-null label."""
    return read_table(spark, data_dir, APPLICATION_TRAIN).filter(F.col(LABEL).isNotNull())
