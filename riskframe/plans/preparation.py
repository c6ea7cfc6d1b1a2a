"""Model-preparation jobs: fill values, scaling, splits, folds and rebalancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import numeric_columns
from riskframe.operators import preparation, sampling
from riskframe.sources import tables as tb

KEY = tb.ENTITY_KEY
LABEL = tb.LABEL

# Columns standardised by the scaling job (a slice of the served features).
SCALED_COLUMNS = [
    "EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_REGISTRATION", "DAYS_LAST_PHONE_CHANGE", "AMT_ANNUITY",
    "REGION_POPULATION_RELATIVE", "TOTALAREA_MODE", "HOUR_APPR_PROCESS_START",
]

# The two features SMOTE interpolates on.
SMOTE_FEATURES = ["EXT_SOURCE_2", "EXT_SOURCE_3"]


def impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill values (mean, median, most frequent, constant 0) of every numeric application column."""
    apps = tb.read_table(spark, data_dir, tb.APPLICATION_TRAIN)
    return preparation.fit_fill_values(apps, numeric_columns(apps, [KEY, LABEL]))


def train_test_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.2) -> DataFrame:
    """Labelled applications split into train and a fixed-size test set by a seeded hash of the key."""
    apps = tb.labelled_applications(spark, data_dir).select(KEY, LABEL)
    return preparation.split_train_test(apps, KEY, test_fraction)


def assign_folds(spark: SparkSession, data_dir: str, k: int = 7, stratified: bool = False) -> DataFrame:
    """Labelled applications assigned to ``k`` near-equal folds by a seeded hash of the key.

    With ``stratified`` every fold keeps the default rate of the whole set.
    """
    apps = tb.labelled_applications(spark, data_dir).select(KEY, LABEL)
    return preparation.assign_folds(apps, KEY, k, stratify_by=LABEL if stratified else None)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled applications centred and scaled with statistics fitted on the labelled ones."""
    train = tb.read_table(spark, data_dir, tb.APPLICATION_TRAIN)
    scaling = preparation.collect_scaling(preparation.fit_scaling(train, SCALED_COLUMNS))
    test = tb.read_table(spark, data_dir, tb.APPLICATION_TEST).select(KEY, *SCALED_COLUMNS)
    return preparation.apply_scaling(test, scaling)


STANDARDIZE_SQL = """
WITH t AS (SELECT * REPLACE (
    CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS EXT_SOURCE_2,
    CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS EXT_SOURCE_3,
    CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END AS DAYS_REGISTRATION,
    CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END AS DAYS_LAST_PHONE_CHANGE,
    CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY,
    CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END AS REGION_POPULATION_RELATIVE,
    CASE WHEN isnan(TOTALAREA_MODE) THEN NULL ELSE TOTALAREA_MODE END AS TOTALAREA_MODE) FROM application_train),
s AS (SELECT
    coalesce(avg(EXT_SOURCE_2), 0) m1, CASE WHEN coalesce(stddev_pop(EXT_SOURCE_2), 0) = 0 THEN 1 ELSE stddev_pop(EXT_SOURCE_2) END s1,
    coalesce(avg(EXT_SOURCE_3), 0) m2, CASE WHEN coalesce(stddev_pop(EXT_SOURCE_3), 0) = 0 THEN 1 ELSE stddev_pop(EXT_SOURCE_3) END s2,
    coalesce(avg(DAYS_REGISTRATION), 0) m3, CASE WHEN coalesce(stddev_pop(DAYS_REGISTRATION), 0) = 0 THEN 1 ELSE stddev_pop(DAYS_REGISTRATION) END s3,
    coalesce(avg(DAYS_LAST_PHONE_CHANGE), 0) m4, CASE WHEN coalesce(stddev_pop(DAYS_LAST_PHONE_CHANGE), 0) = 0 THEN 1 ELSE stddev_pop(DAYS_LAST_PHONE_CHANGE) END s4,
    coalesce(avg(AMT_ANNUITY), 0) m5, CASE WHEN coalesce(stddev_pop(AMT_ANNUITY), 0) = 0 THEN 1 ELSE stddev_pop(AMT_ANNUITY) END s5,
    coalesce(avg(REGION_POPULATION_RELATIVE), 0) m6, CASE WHEN coalesce(stddev_pop(REGION_POPULATION_RELATIVE), 0) = 0 THEN 1 ELSE stddev_pop(REGION_POPULATION_RELATIVE) END s6,
    coalesce(avg(TOTALAREA_MODE), 0) m7, CASE WHEN coalesce(stddev_pop(TOTALAREA_MODE), 0) = 0 THEN 1 ELSE stddev_pop(TOTALAREA_MODE) END s7,
    coalesce(avg(HOUR_APPR_PROCESS_START), 0) m8, CASE WHEN coalesce(stddev_pop(HOUR_APPR_PROCESS_START), 0) = 0 THEN 1 ELSE stddev_pop(HOUR_APPR_PROCESS_START) END s8
  FROM t)
SELECT a.SK_ID_CURR,
  (CASE WHEN isnan(a.EXT_SOURCE_2) THEN NULL ELSE a.EXT_SOURCE_2 END - m1) / s1 AS EXT_SOURCE_2,
  (CASE WHEN isnan(a.EXT_SOURCE_3) THEN NULL ELSE a.EXT_SOURCE_3 END - m2) / s2 AS EXT_SOURCE_3,
  (CASE WHEN isnan(a.DAYS_REGISTRATION) THEN NULL ELSE a.DAYS_REGISTRATION END - m3) / s3 AS DAYS_REGISTRATION,
  (CASE WHEN isnan(a.DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE a.DAYS_LAST_PHONE_CHANGE END - m4) / s4 AS DAYS_LAST_PHONE_CHANGE,
  (CASE WHEN isnan(a.AMT_ANNUITY) THEN NULL ELSE a.AMT_ANNUITY END - m5) / s5 AS AMT_ANNUITY,
  (CASE WHEN isnan(a.REGION_POPULATION_RELATIVE) THEN NULL ELSE a.REGION_POPULATION_RELATIVE END - m6) / s6 AS REGION_POPULATION_RELATIVE,
  (CASE WHEN isnan(a.TOTALAREA_MODE) THEN NULL ELSE a.TOTALAREA_MODE END - m7) / s7 AS TOTALAREA_MODE,
  (a.HOUR_APPR_PROCESS_START - m8) / s8 AS HOUR_APPR_PROCESS_START
FROM application_test a, s
"""


def undersample(spark: SparkSession, data_dir: str, ratio: float = 1.0) -> DataFrame:
    """Every defaulter and a seeded-hash subset of non-defaulters, ``ratio`` minority to majority."""
    apps = tb.labelled_applications(spark, data_dir).select(KEY, LABEL)
    return sampling.undersample(apps, KEY, LABEL, ratio)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label class: rows and the weight n / (2 * rows) that balances the classes."""
    apps = tb.labelled_applications(spark, data_dir)
    return sampling.class_weights(apps, LABEL)


CLASS_WEIGHTS_SQL = """
SELECT TARGET, count(*) AS rows, sum(count(*)) OVER () / (2.0 * count(*)) AS weight
FROM application_train WHERE TARGET IS NOT NULL GROUP BY TARGET
"""


def smote(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Synthetic defaulters between a defaulter and one of its five nearest defaulter neighbours."""
    apps = tb.labelled_applications(spark, data_dir).select(KEY, LABEL, *SMOTE_FEATURES)
    return sampling.smote(apps, KEY, LABEL, SMOTE_FEATURES, minority=1, k=5, seed=seed)


def _hash_sql(prefix: str) -> str:
    return f"('0x' || substr(md5('{prefix}' || SK_ID_CURR::VARCHAR), 1, 8))::BIGINT / 4294967296.0"


TRAIN_TEST_SPLIT_SQL = f"""
WITH l AS (SELECT SK_ID_CURR, TARGET, row_number() OVER (ORDER BY {_hash_sql('split:42:')}, SK_ID_CURR) - 1 AS pos
           FROM application_train WHERE TARGET IS NOT NULL)
SELECT SK_ID_CURR, TARGET, CASE WHEN pos < ceil(0.2 * (SELECT count(*) FROM l)) THEN 'test' ELSE 'train' END AS split FROM l
"""

ASSIGN_FOLDS_SQL = f"""
SELECT SK_ID_CURR, TARGET,
  ((row_number() OVER (ORDER BY {_hash_sql('fold:1001:')}, SK_ID_CURR) - 1) % 7 + 1)::INTEGER AS fold
FROM application_train WHERE TARGET IS NOT NULL
"""

UNDERSAMPLE_SQL = f"""
WITH l AS (SELECT SK_ID_CURR, TARGET FROM application_train WHERE TARGET IS NOT NULL),
c AS (SELECT TARGET, count(*) AS n FROM l GROUP BY TARGET),
m AS (SELECT TARGET AS minority, n AS n_min FROM c ORDER BY n, TARGET LIMIT 1),
r AS (SELECT l.*, row_number() OVER (PARTITION BY TARGET ORDER BY {_hash_sql('under:42:')}, SK_ID_CURR) - 1 AS pos FROM l)
SELECT SK_ID_CURR, TARGET FROM r, m WHERE TARGET = minority OR pos < n_min
"""

IMPUTE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, coalesce(avg(v), 0) AS mean, coalesce(quantile_cont(v, 0.5), 0) AS median,
  coalesce((SELECT v FROM (SELECT CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS v FROM application_train)
            WHERE v IS NOT NULL GROUP BY v ORDER BY count(*) DESC, v LIMIT 1), 0) AS most_frequent, 0.0::DOUBLE AS constant
FROM (SELECT CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS v FROM application_train)"""
    for c in [
        "CNT_CHILDREN", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "REGION_POPULATION_RELATIVE",
        "DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_REGISTRATION", "DAYS_ID_PUBLISH", "OWN_CAR_AGE", "FLAG_MOBIL", "FLAG_DOCUMENT_2",
        "CNT_FAM_MEMBERS", "REGION_RATING_CLIENT", "HOUR_APPR_PROCESS_START", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3",
        "TOTALAREA_MODE", "DAYS_LAST_PHONE_CHANGE", "AMT_REQ_CREDIT_BUREAU_YEAR",
    ]
)
