"""Loading, cleaning and encoding jobs over the application and history tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.columns import is_finite, is_sentinel, nan_to_null, null_sentinel, numeric_columns, ratio, text_columns
from riskframe.operators import encoding, profiling
from riskframe.plans.recipes import PREVIOUS_DAY_COLUMNS
from riskframe.session import job_dir
from riskframe.sources import tables as tb

KEY = tb.ENTITY_KEY
LABEL = tb.LABEL


def drop_degenerate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which application columns carry no information: all missing, or one value everywhere.

    One row per column but the key and label, with the reason ('all_null',
    'constant') or NULL when the column is kept. One pass over the table.
    """
    apps = tb.read_table(spark, data_dir, tb.APPLICATION_TRAIN)
    return profiling.degenerate_columns(apps, exclude=[KEY, LABEL])


def drop_sparse(spark: SparkSession, data_dir: str, threshold: float = 50.0) -> DataFrame:
    """Which application columns are kept for having under ``threshold`` percent missing values."""
    apps = tb.read_raw(spark, data_dir, tb.APPLICATION_TRAIN)
    return profiling.sparse_columns(apps, threshold)


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous applications' day columns with the 365243 sentinel turned into NULL, and its count per row."""
    prev = tb.read_table(spark, data_dir, tb.PREVIOUS_APPLICATION)
    cleaned = [null_sentinel(F.col(c)).cast("double").alias(c) for c in PREVIOUS_DAY_COLUMNS]
    n = sum((is_sentinel(F.col(c)).cast("int") for c in PREVIOUS_DAY_COLUMNS), F.lit(0))
    return prev.select("SK_ID_PREV", "SK_ID_CURR", *cleaned, n.cast("int").alias("n_sentinels"))


NULL_SENTINELS_SQL = """
SELECT SK_ID_PREV, SK_ID_CURR,
  CASE WHEN DAYS_FIRST_DRAWING = 365243 OR isnan(DAYS_FIRST_DRAWING) THEN NULL ELSE DAYS_FIRST_DRAWING END AS DAYS_FIRST_DRAWING,
  CASE WHEN DAYS_FIRST_DUE = 365243 OR isnan(DAYS_FIRST_DUE) THEN NULL ELSE DAYS_FIRST_DUE END AS DAYS_FIRST_DUE,
  CASE WHEN DAYS_LAST_DUE_1ST_VERSION = 365243 OR isnan(DAYS_LAST_DUE_1ST_VERSION) THEN NULL ELSE DAYS_LAST_DUE_1ST_VERSION END AS DAYS_LAST_DUE_1ST_VERSION,
  CASE WHEN DAYS_LAST_DUE = 365243 OR isnan(DAYS_LAST_DUE) THEN NULL ELSE DAYS_LAST_DUE END AS DAYS_LAST_DUE,
  CASE WHEN DAYS_TERMINATION = 365243 OR isnan(DAYS_TERMINATION) THEN NULL ELSE DAYS_TERMINATION END AS DAYS_TERMINATION,
  CAST(coalesce(DAYS_FIRST_DRAWING = 365243, false)::int + coalesce(DAYS_FIRST_DUE = 365243, false)::int
     + coalesce(DAYS_LAST_DUE_1ST_VERSION = 365243, false)::int + coalesce(DAYS_LAST_DUE = 365243, false)::int
     + coalesce(DAYS_TERMINATION = 365243, false)::int AS INTEGER) AS n_sentinels
FROM previous_application
"""


def null_infinities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asked-to-granted ratio of previous applications, with infinite results turned into NULL."""
    prev = tb.read_table(spark, data_dir, tb.PREVIOUS_APPLICATION)
    raw = ratio(F.col("AMT_APPLICATION"), F.col("AMT_CREDIT"))
    out = prev.select("SK_ID_PREV", raw.alias("raw_ratio"))
    return out.select(
        "SK_ID_PREV",
        "raw_ratio",
        F.when(is_finite(F.col("raw_ratio")), F.col("raw_ratio")).alias("APP_CREDIT_PERC"),
        F.coalesce(F.abs(F.col("raw_ratio")) == F.lit(float("inf")), F.lit(False)).alias("was_infinite"),
    )


NULL_INFINITIES_SQL = """
WITH r AS (
  SELECT SK_ID_PREV,
    CASE WHEN AMT_APPLICATION IS NULL OR AMT_CREDIT IS NULL OR isnan(AMT_APPLICATION) OR isnan(AMT_CREDIT) THEN NULL
         WHEN AMT_CREDIT = 0 AND AMT_APPLICATION > 0 THEN 'Infinity'::DOUBLE
         WHEN AMT_CREDIT = 0 AND AMT_APPLICATION < 0 THEN '-Infinity'::DOUBLE
         WHEN AMT_CREDIT = 0 THEN NULL
         ELSE AMT_APPLICATION / AMT_CREDIT END AS raw_ratio
  FROM previous_application)
SELECT SK_ID_PREV, raw_ratio,
  CASE WHEN isinf(raw_ratio) THEN NULL ELSE raw_ratio END AS APP_CREDIT_PERC,
  coalesce(isinf(raw_ratio), false) AS was_infinite
FROM r
"""


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 codes for application text columns with at most two values, NULL counted as a value."""
    apps = tb.read_table(spark, data_dir, tb.APPLICATION_TRAIN)
    return encoding.fit_label_codes(apps, text_columns(apps))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One indicator per value for application text columns with three or more values (NULL counted)."""
    apps = tb.read_table(spark, data_dir, tb.APPLICATION_TRAIN)
    return encoding.fit_one_hot(apps, text_columns(apps))


def sanitize_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe, case-insensitively unique names for the application indicator columns."""
    apps = tb.read_table(spark, data_dir, tb.APPLICATION_TRAIN)
    return encoding.safe_feature_names(encoding.fit_one_hot(apps, text_columns(apps)), apps.columns)


def numeric_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every application as numbers under safe feature names, with the encodings fitted on the labelled file.

    One row per application and feature that has a value, so a category of any rarity is
    kept without a column of its own.
    """
    fitted = tb.read_table(spark, data_dir, tb.APPLICATION_TRAIN)
    text = text_columns(fitted)
    names = encoding.safe_feature_names(encoding.fit_one_hot(fitted, text), fitted.columns)
    apps = tb.read_applications(spark, data_dir)
    return encoding.long_matrix(apps, KEY, numeric_columns(apps, [KEY, LABEL]), encoding.fit_label_codes(fitted, text), names)


def training_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled applications with every column as stored, key and label included."""
    return tb.read_raw(spark, data_dir, tb.APPLICATION_TRAIN).filter(F.col(LABEL).isNotNull())


TRAINING_VIEW_SQL = """
SELECT * FROM application_train WHERE TARGET IS NOT NULL
"""

# Declared schema of the application files; the unlabelled file lacks TARGET.
APPLICATION_SCHEMA = T.StructType(
    [
        T.StructField("SK_ID_CURR", T.LongType()),
        T.StructField("TARGET", T.IntegerType()),
        *[T.StructField(n, T.StringType()) for n in ["NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY"]],
        T.StructField("CNT_CHILDREN", T.LongType()),
        *[T.StructField(n, T.DoubleType()) for n in ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE"]],
        *[
            T.StructField(n, T.StringType())
            for n in ["NAME_TYPE_SUITE", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE"]
        ],
        T.StructField("REGION_POPULATION_RELATIVE", T.DoubleType()),
        T.StructField("DAYS_BIRTH", T.LongType()),
        T.StructField("DAYS_EMPLOYED", T.LongType()),
        T.StructField("DAYS_REGISTRATION", T.DoubleType()),
        T.StructField("DAYS_ID_PUBLISH", T.LongType()),
        T.StructField("OWN_CAR_AGE", T.DoubleType()),
        T.StructField("FLAG_MOBIL", T.LongType()),
        T.StructField("FLAG_DOCUMENT_2", T.LongType()),
        T.StructField("OCCUPATION_TYPE", T.StringType()),
        T.StructField("CNT_FAM_MEMBERS", T.DoubleType()),
        T.StructField("REGION_RATING_CLIENT", T.LongType()),
        T.StructField("WEEKDAY_APPR_PROCESS_START", T.StringType()),
        T.StructField("HOUR_APPR_PROCESS_START", T.LongType()),
        T.StructField("ORGANIZATION_TYPE", T.StringType()),
        *[T.StructField(n, T.DoubleType()) for n in ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "TOTALAREA_MODE"]],
        T.StructField("EMERGENCYSTATE_MODE", T.StringType()),
        T.StructField("DAYS_LAST_PHONE_CHANGE", T.DoubleType()),
        T.StructField("AMT_REQ_CREDIT_BUREAU_YEAR", T.DoubleType()),
    ]
)


def stack_with_quarantine(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stack the two application files and split off rows whose key is NULL or repeated.

    Returns (accepted, quarantined). A repeated key sends all of its rows to
    quarantine with reason 'duplicate_key'; a NULL key gives 'null_key'. The
    repeat check is a count per key (one shuffle by key; partial counts keep a
    hot key cheap). Accepted plus quarantined rows equal the input rows.
    """
    stacked = train.withColumn("is_train", F.lit(True)).unionByName(
        test.withColumn("is_train", F.lit(False)), allowMissingColumns=True
    )
    stacked = stacked.select(*train.columns, "is_train")
    counts = stacked.filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
    flagged = stacked.join(counts, KEY, "left")
    reason = F.when(F.col(KEY).isNull(), F.lit("null_key")).when(F.col("_n") > 1, F.lit("duplicate_key"))
    flagged = flagged.withColumn("reject_reason", reason)
    accepted = flagged.filter(F.col("reject_reason").isNull()).select(*train.columns, "is_train")
    quarantined = flagged.filter(F.col("reject_reason").isNotNull()).select(*train.columns, "is_train", "reject_reason")
    return accepted, quarantined


def load_applications(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read both application files with declared schemas, quarantine bad keys, write one stacked table.

    Writes ``applications`` and ``quarantine`` Parquet tables below ``out_dir``
    (by default a fresh folder in the shared work folder) and returns the
    written application table.
    """
    schema = APPLICATION_SCHEMA
    train = spark.read.schema(schema).parquet(tb.table_path(data_dir, tb.APPLICATION_TRAIN))
    test_schema = T.StructType([f for f in schema.fields if f.name != LABEL])
    test = spark.read.schema(test_schema).parquet(tb.table_path(data_dir, tb.APPLICATION_TEST))
    accepted, quarantined = stack_with_quarantine(nan_to_null(train), nan_to_null(test))
    out_dir = out_dir or job_dir(spark, "load_applications")
    accepted.write.parquet(os.path.join(out_dir, "applications"))
    quarantined.write.parquet(os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(os.path.join(out_dir, "applications"))


LOAD_APPLICATIONS_SQL = """
WITH s AS (
  SELECT *, true AS is_train FROM application_train
  UNION ALL BY NAME
  SELECT *, NULL::INTEGER AS TARGET, false AS is_train FROM application_test),
k AS (SELECT SK_ID_CURR FROM s WHERE SK_ID_CURR IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
SELECT s.* REPLACE (
  CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL,
  CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS AMT_CREDIT,
  CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY,
  CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS AMT_GOODS_PRICE,
  CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END AS REGION_POPULATION_RELATIVE,
  CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END AS DAYS_REGISTRATION,
  CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END AS OWN_CAR_AGE,
  CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS CNT_FAM_MEMBERS,
  CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS EXT_SOURCE_1,
  CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS EXT_SOURCE_2,
  CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS EXT_SOURCE_3,
  CASE WHEN isnan(TOTALAREA_MODE) THEN NULL ELSE TOTALAREA_MODE END AS TOTALAREA_MODE,
  CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END AS DAYS_LAST_PHONE_CHANGE,
  CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END AS AMT_REQ_CREDIT_BUREAU_YEAR)
FROM s JOIN k USING (SK_ID_CURR)
"""


def debug_subset(spark: SparkSession, data_dir: str, n: int = 10000) -> DataFrame:
    """Complete instalment histories of the ``n`` applicants with the smallest keys.

    The applicant cut is a top-n over keys (each task keeps its n smallest,
    then one merge of at most n keys per task), and histories are taken whole
    with a semi-join, so no applicant loses rows.
    """
    apps = tb.read_applications(spark, data_dir).select(KEY).filter(F.col(KEY).isNotNull()).distinct()
    chosen = apps.orderBy(KEY).limit(n)
    ins = tb.read_raw(spark, data_dir, tb.INSTALLMENTS_PAYMENTS)
    return ins.join(chosen, KEY, "left_semi").select(*ins.columns)


DEBUG_SUBSET_SQL = """
WITH a AS (
  SELECT DISTINCT SK_ID_CURR FROM (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test)
  WHERE SK_ID_CURR IS NOT NULL ORDER BY SK_ID_CURR LIMIT 10000)
SELECT i.* FROM installments_payments i WHERE i.SK_ID_CURR IN (SELECT SK_ID_CURR FROM a)
"""


# Reference SQL over the declared application columns (file order).
APPLICATION_COLUMNS = [f.name for f in APPLICATION_SCHEMA.fields]
APPLICATION_TEXT = [f.name for f in APPLICATION_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
_APPLICATION_DOUBLES = {f.name for f in APPLICATION_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)}


def _present(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in _APPLICATION_DOUBLES else c


DROP_DEGENERATE_SQL = (
    "WITH s AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count({_present(c)}) AS nn, count(DISTINCT {_present(c)}) AS nd, count(*) AS n "
        f"FROM application_train"
        for c in APPLICATION_COLUMNS
        if c not in (KEY, LABEL)
    )
    + ") SELECT column_name, reason IS NULL AS kept, reason FROM (SELECT column_name, "
    "CASE WHEN nn = 0 THEN 'all_null' WHEN nn = n AND nd = 1 THEN 'constant' END AS reason FROM s)"
)

DROP_SPARSE_SQL = (
    "WITH s AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, 100.0 * count(*) FILTER (WHERE ({_present(c)}) IS NULL) / count(*) AS missing_pct "
        f"FROM application_train"
        for c in APPLICATION_COLUMNS
    )
    + ") SELECT column_name, missing_pct, missing_pct < 50 AS kept FROM s"
)

_TEXT_LEVELS = (
    "WITH l AS (SELECT * FROM (SELECT " + ", ".join(APPLICATION_TEXT) + " FROM application_train) "
    "UNPIVOT INCLUDE NULLS (value FOR column_name IN (" + ", ".join(APPLICATION_TEXT) + "))), "
    "d AS (SELECT column_name, value, count(*) AS rows FROM l GROUP BY column_name, value), "
    "c AS (SELECT column_name, count(*) AS k FROM d GROUP BY column_name) "
)

LABEL_ENCODE_SQL = _TEXT_LEVELS + (
    "SELECT d.column_name, d.value, "
    "(row_number() OVER (PARTITION BY d.column_name ORDER BY d.value NULLS LAST) - 1)::INTEGER AS code "
    "FROM d JOIN c USING (column_name) WHERE k <= 2"
)

ONE_HOT_SQL = _TEXT_LEVELS + (
    "SELECT d.column_name, d.value, d.column_name || '_' || d.value AS feature_name, d.rows "
    "FROM d JOIN c USING (column_name) WHERE k >= 3 AND d.value IS NOT NULL"
)
