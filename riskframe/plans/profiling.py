"""Profiling and data-quality jobs over the raw loan tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import DAY_SENTINEL, is_sentinel, numeric_columns, ratio, text_columns
from riskframe.operators import profiling
from riskframe.plans.recipes import APPLICATION_RATIOS, application_derived
from riskframe.sources import tables as tb

KEY = tb.ENTITY_KEY
LABEL = tb.LABEL

# Tables checked for repeated rows.
DUPLICATE_CHECK_TABLES = tb.LOAN_TABLES + [tb.COLUMN_DESCRIPTIONS, tb.SCORING_REQUESTS, tb.EXPERIMENT_RUNS, tb.RUN_METRICS]

# Child-to-parent references validated by orphan_child_rows: (child, key, parent tables).
REFERENCES = [
    (tb.BUREAU, KEY, [tb.APPLICATION_TRAIN, tb.APPLICATION_TEST]),
    (tb.PREVIOUS_APPLICATION, KEY, [tb.APPLICATION_TRAIN, tb.APPLICATION_TEST]),
    (tb.POS_CASH_BALANCE, KEY, [tb.APPLICATION_TRAIN, tb.APPLICATION_TEST]),
    (tb.INSTALLMENTS_PAYMENTS, KEY, [tb.APPLICATION_TRAIN, tb.APPLICATION_TEST]),
    (tb.CREDIT_CARD_BALANCE, KEY, [tb.APPLICATION_TRAIN, tb.APPLICATION_TEST]),
    (tb.BUREAU_BALANCE, "SK_ID_BUREAU", [tb.BUREAU]),
    (tb.POS_CASH_BALANCE, "SK_ID_PREV", [tb.PREVIOUS_APPLICATION]),
    (tb.INSTALLMENTS_PAYMENTS, "SK_ID_PREV", [tb.PREVIOUS_APPLICATION]),
    (tb.CREDIT_CARD_BALANCE, "SK_ID_PREV", [tb.PREVIOUS_APPLICATION]),
]


def _age_years(df: DataFrame) -> DataFrame:
    return df.withColumn("age", F.abs(F.col("DAYS_BIRTH")) / F.lit(365.0))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of every numeric application column."""
    apps = tb.read_table(spark, data_dir, tb.APPLICATION_TRAIN)
    return profiling.numeric_profile(apps, numeric_columns(apps))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values and non-null count of every application column."""
    apps = tb.read_table(spark, data_dir, tb.APPLICATION_TRAIN)
    return profiling.distinct_counts(apps)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and fully repeated rows of every raw table."""
    parts = [profiling.duplicate_count(tb.read_raw(spark, data_dir, t), t) for t in DUPLICATE_CHECK_TABLES]
    return reduce(DataFrame.unionByName, parts)


def category_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five distinct values of each application text column, by the smallest key holding them."""
    apps = tb.read_table(spark, data_dir, tb.APPLICATION_TRAIN)
    return profiling.first_values(apps, text_columns(apps), KEY, 5)


CATEGORY_SAMPLES_SQL = """
WITH a AS (SELECT SK_ID_CURR, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE,
      NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE,
      WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, EMERGENCYSTATE_MODE FROM application_train),
l AS (SELECT * FROM a UNPIVOT INCLUDE NULLS (value FOR column_name IN (NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR,
      FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE,
      OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, EMERGENCYSTATE_MODE))),
f AS (SELECT column_name, value, min(SK_ID_CURR) AS k FROM l GROUP BY ALL)
SELECT column_name, position::INTEGER AS position, value FROM (
  SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY k, value NULLS LAST) AS position FROM f)
WHERE position <= 5
"""


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and percentage of every column of every raw loan table."""
    parts = []
    for t in tb.LOAN_TABLES:
        m = profiling.missing_percentages(tb.read_raw(spark, data_dir, t))
        parts.append(m.select(F.lit(t).alias("table_name"), "column_name", "missing", "missing_pct"))
    return reduce(DataFrame.unionByName, parts)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications counted by the exact set of columns they are missing."""
    return profiling.missing_patterns(tb.read_raw(spark, data_dir, tb.APPLICATION_TRAIN))


def missing_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and maximum of the per-column missing percentage of the application table."""
    m = profiling.missing_percentages(tb.read_raw(spark, data_dir, tb.APPLICATION_TRAIN))
    return profiling.quartiles_of(m, "missing_pct")


def infinite_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative infinities produced by the unguarded ratio features, features with any only."""
    apps = application_derived(tb.read_applications(spark, data_dir))
    inf = F.lit(float("inf"))
    parts = []
    app_aggs = []
    for name, _, _ in APPLICATION_RATIOS:
        app_aggs += [F.count_if(F.col(name) == inf).alias(f"{name}__pos"), F.count_if(F.col(name) == -inf).alias(f"{name}__neg")]
    parts.append((apps.agg(*app_aggs), [n for n, _, _ in APPLICATION_RATIOS]))
    prev = tb.read_table(spark, data_dir, tb.PREVIOUS_APPLICATION).select(
        ratio(F.col("AMT_APPLICATION"), F.col("AMT_CREDIT")).alias("APP_CREDIT_PERC")
    )
    parts.append((prev.agg(F.count_if(F.col("APP_CREDIT_PERC") == inf).alias("APP_CREDIT_PERC__pos"),
                           F.count_if(F.col("APP_CREDIT_PERC") == -inf).alias("APP_CREDIT_PERC__neg")), ["APP_CREDIT_PERC"]))
    ins = tb.read_table(spark, data_dir, tb.INSTALLMENTS_PAYMENTS).select(
        ratio(F.col("AMT_PAYMENT"), F.col("AMT_INSTALMENT")).alias("PAYMENT_PERC")
    )
    parts.append((ins.agg(F.count_if(F.col("PAYMENT_PERC") == inf).alias("PAYMENT_PERC__pos"),
                          F.count_if(F.col("PAYMENT_PERC") == -inf).alias("PAYMENT_PERC__neg")), ["PAYMENT_PERC"]))
    longs = []
    for row, names in parts:
        structs = [F.struct(F.lit(n).alias("feature"), F.col(f"{n}__pos").alias("positive_infinite"),
                            F.col(f"{n}__neg").alias("negative_infinite")) for n in names]
        longs.append(row.select(F.inline(F.array(*structs))))
    out = reduce(DataFrame.unionByName, longs)
    return out.filter((F.col("positive_infinite") + F.col("negative_infinite")) > 0)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled applications per label value and their share."""
    return profiling.label_counts(tb.read_table(spark, data_dir, tb.APPLICATION_TRAIN), LABEL)


CLASS_BALANCE_SQL = """
SELECT TARGET, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM application_train WHERE TARGET IS NOT NULL GROUP BY TARGET
"""


def histogram(spark: SparkSession, data_dir: str, bins: int = 25) -> DataFrame:
    """Applicant age in years in ``bins`` equal-width bins, both application tables."""
    apps = _age_years(tb.read_applications(spark, data_dir))
    return profiling.equal_width_histogram(apps, "age", bins)


def density_by_class(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of applicant age per label class on a 200-point grid."""
    apps = _age_years(tb.read_table(spark, data_dir, tb.APPLICATION_TRAIN))
    return profiling.gaussian_density(apps, "age", LABEL, points)


def binned_target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate and mean age in five-year bands (20, 25] to (65, 70]."""
    apps = _age_years(tb.labelled_applications(spark, data_dir))
    return profiling.right_closed_bands(apps, "age", LABEL, 20, 5, 10)


BINNED_TARGET_RATE_SQL = """
WITH b AS (SELECT (20 + 5 * i)::INTEGER AS lower, (25 + 5 * i)::INTEGER AS upper FROM range(10) t(i)),
a AS (SELECT abs(DAYS_BIRTH) / 365.0 AS age, TARGET FROM application_train WHERE TARGET IS NOT NULL AND DAYS_BIRTH IS NOT NULL)
SELECT lower, upper, count(a.age) AS applicants, avg(a.TARGET) AS default_rate, avg(a.age) AS mean_age
FROM b LEFT JOIN a ON a.age > b.lower AND a.age <= b.upper GROUP BY lower, upper
"""


def sentinel_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate of labelled applications with and without the employment-days sentinel."""
    apps = tb.labelled_applications(spark, data_dir)
    flag = is_sentinel(F.col("DAYS_EMPLOYED"), DAY_SENTINEL).alias("is_sentinel")
    return apps.groupBy(flag).agg(F.count(F.lit(1)).alias("rows"), F.avg(LABEL).alias("default_rate"))


SENTINEL_IMPACT_SQL = """
SELECT coalesce(DAYS_EMPLOYED = 365243, false) AS is_sentinel, count(*) AS rows, avg(TARGET) AS default_rate
FROM application_train WHERE TARGET IS NOT NULL GROUP BY 1
"""


def describe_columns(spark: SparkSession, data_dir: str, file: str = "bureau.csv") -> DataFrame:
    """Data-dictionary rows describing the columns of one raw file."""
    d = tb.read_raw(spark, data_dir, tb.COLUMN_DESCRIPTIONS)
    return d.filter(F.col("Table") == F.lit(file)).select("row_num", "Row", "Description")


DESCRIBE_COLUMNS_SQL = """
SELECT row_num, "Row", "Description" FROM column_descriptions WHERE "Table" = 'bureau.csv'
"""


def orphan_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each history table whose parent key is NULL or absent from the parent table.

    Child rows are counted per key before they meet the parent's keys, so a key
    that holds a large share of a table costs one row, and one read gives both totals.
    """
    parts = []
    for child, key, parents in REFERENCES:
        per_key = tb.read_raw(spark, data_dir, child).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        parent_keys = reduce(
            DataFrame.unionByName, [tb.read_raw(spark, data_dir, p).select(key) for p in parents]
        ).filter(F.col(key).isNotNull()).distinct().withColumn("known", F.lit(True))
        total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
        parts.append(per_key.join(parent_keys, key, "left").agg(
            F.lit(child).alias("table_name"), F.lit(key).alias("key_column"), total("n").alias("rows"),
            total(F.when(F.col("known").isNull(), F.col("n"))).alias("orphan_rows")))
    return reduce(DataFrame.unionByName, parts)


ORPHAN_CHILD_ROWS_SQL = """
WITH apps AS (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test)
SELECT 'bureau' AS table_name, 'SK_ID_CURR' AS key_column, count(*) AS rows,
  count(*) FILTER (WHERE SK_ID_CURR IS NULL OR SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM apps WHERE SK_ID_CURR IS NOT NULL)) AS orphan_rows FROM bureau
UNION ALL SELECT 'previous_application', 'SK_ID_CURR', count(*),
  count(*) FILTER (WHERE SK_ID_CURR IS NULL OR SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM apps WHERE SK_ID_CURR IS NOT NULL)) FROM previous_application
UNION ALL SELECT 'pos_cash_balance', 'SK_ID_CURR', count(*),
  count(*) FILTER (WHERE SK_ID_CURR IS NULL OR SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM apps WHERE SK_ID_CURR IS NOT NULL)) FROM pos_cash_balance
UNION ALL SELECT 'installments_payments', 'SK_ID_CURR', count(*),
  count(*) FILTER (WHERE SK_ID_CURR IS NULL OR SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM apps WHERE SK_ID_CURR IS NOT NULL)) FROM installments_payments
UNION ALL SELECT 'credit_card_balance', 'SK_ID_CURR', count(*),
  count(*) FILTER (WHERE SK_ID_CURR IS NULL OR SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM apps WHERE SK_ID_CURR IS NOT NULL)) FROM credit_card_balance
UNION ALL SELECT 'bureau_balance', 'SK_ID_BUREAU', count(*),
  count(*) FILTER (WHERE SK_ID_BUREAU IS NULL OR SK_ID_BUREAU NOT IN (SELECT SK_ID_BUREAU FROM bureau WHERE SK_ID_BUREAU IS NOT NULL)) FROM bureau_balance
UNION ALL SELECT 'pos_cash_balance', 'SK_ID_PREV', count(*),
  count(*) FILTER (WHERE SK_ID_PREV IS NULL OR SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application WHERE SK_ID_PREV IS NOT NULL)) FROM pos_cash_balance
UNION ALL SELECT 'installments_payments', 'SK_ID_PREV', count(*),
  count(*) FILTER (WHERE SK_ID_PREV IS NULL OR SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application WHERE SK_ID_PREV IS NOT NULL)) FROM installments_payments
UNION ALL SELECT 'credit_card_balance', 'SK_ID_PREV', count(*),
  count(*) FILTER (WHERE SK_ID_PREV IS NULL OR SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application WHERE SK_ID_PREV IS NOT NULL)) FROM credit_card_balance
"""


DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"
    for t in DUPLICATE_CHECK_TABLES
)

HISTOGRAM_SQL = """
WITH a AS (SELECT abs(DAYS_BIRTH) / 365.0 AS age FROM (SELECT DAYS_BIRTH FROM application_train UNION ALL
           SELECT DAYS_BIRTH FROM application_test) WHERE DAYS_BIRTH IS NOT NULL),
s AS (SELECT min(age) AS lo, max(age) AS hi, (max(age) - min(age)) / 25 AS w FROM a),
bins AS (SELECT range::INTEGER AS bin FROM range(25))
SELECT bin, lo + bin * w AS lower, lo + (bin + 1) * w AS upper,
  (SELECT count(*) FROM a WHERE age >= lo + bin * w AND (age < lo + (bin + 1) * w OR (bin = 24 AND age <= hi))) AS rows
FROM bins, s
"""


def _reference_lists():
    from riskframe.plans.cleaning import APPLICATION_COLUMNS, APPLICATION_SCHEMA
    from pyspark.sql import types as T

    doubles = {f.name for f in APPLICATION_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)}
    numeric = [f.name for f in APPLICATION_SCHEMA.fields if isinstance(f.dataType, (T.DoubleType, T.LongType, T.IntegerType))]
    return APPLICATION_COLUMNS, doubles, numeric


_COLS, _DOUBLES, _NUMERIC = _reference_lists()


def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in _DOUBLES else c


DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {_clean(c)}) AS distinct_values, count({_clean(c)}) AS non_null "
    f"FROM application_train"
    for c in _COLS
)

MISSING_PATTERNS_SQL = (
    "SELECT pattern, n_missing::INTEGER AS n_missing, count(*) AS rows FROM (SELECT concat_ws(',', "
    + ", ".join(f"CASE WHEN ({_clean(c)}) IS NULL THEN '{c}' END" for c in _COLS)
    + ") AS pattern, "
    + " + ".join(f"(({_clean(c)}) IS NULL)::INTEGER" for c in _COLS)
    + " AS n_missing FROM application_train) GROUP BY pattern, n_missing"
)

MISSING_QUARTILES_SQL = (
    "WITH m AS ("
    + " UNION ALL ".join(
        f"SELECT 100.0 * count(*) FILTER (WHERE ({_clean(c)}) IS NULL) / count(*) AS p FROM application_train" for c in _COLS
    )
    + ") SELECT count(*) AS columns, quantile_cont(p, 0.25) AS q25, quantile_cont(p, 0.5) AS q50, "
    "quantile_cont(p, 0.75) AS q75, max(p) AS max FROM m"
)

PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, "
    f"quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max "
    f"FROM (SELECT ({_clean(c)})::DOUBLE AS v FROM application_train)"
    for c in _NUMERIC
)

INFINITE_COUNTS_SQL = """
WITH a AS (SELECT * FROM (SELECT AMT_CREDIT, AMT_INCOME_TOTAL, AMT_ANNUITY, CNT_FAM_MEMBERS, DAYS_BIRTH, DAYS_EMPLOYED FROM application_train
           UNION ALL SELECT AMT_CREDIT, AMT_INCOME_TOTAL, AMT_ANNUITY, CNT_FAM_MEMBERS, DAYS_BIRTH, DAYS_EMPLOYED FROM application_test)),
r AS (
  SELECT 'CREDIT_INCOME_PERCENT' AS feature, AMT_CREDIT AS n, AMT_INCOME_TOTAL AS d FROM a
  UNION ALL SELECT 'ANNUITY_INCOME_PERCENT', AMT_ANNUITY, AMT_INCOME_TOTAL FROM a
  UNION ALL SELECT 'DAYS_EMPLOYED_PERCENT', CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END, abs(DAYS_BIRTH) FROM a
  UNION ALL SELECT 'INCOME_PER_PERSON', AMT_INCOME_TOTAL, CNT_FAM_MEMBERS FROM a
  UNION ALL SELECT 'PAYMENT_RATE', AMT_ANNUITY, AMT_CREDIT FROM a
  UNION ALL SELECT 'APP_CREDIT_PERC', AMT_APPLICATION, AMT_CREDIT FROM previous_application
  UNION ALL SELECT 'PAYMENT_PERC', AMT_PAYMENT, AMT_INSTALMENT FROM installments_payments)
SELECT feature, count(*) FILTER (WHERE d = 0 AND n > 0) AS positive_infinite, count(*) FILTER (WHERE d = 0 AND n < 0) AS negative_infinite
FROM r WHERE n IS NOT NULL AND d IS NOT NULL AND NOT isnan(n::DOUBLE) AND NOT isnan(d::DOUBLE)
GROUP BY feature HAVING count(*) FILTER (WHERE d = 0 AND n <> 0) > 0
"""

DENSITY_BY_CLASS_SQL = """
WITH x AS (SELECT TARGET, abs(DAYS_BIRTH) / 365.0 AS age FROM application_train WHERE TARGET IS NOT NULL AND DAYS_BIRTH IS NOT NULL),
s AS (SELECT TARGET, count(*) AS n, stddev_samp(age) AS sd, min(age) AS lo, max(age) AS hi FROM x GROUP BY TARGET HAVING count(*) >= 2 AND stddev_samp(age) > 0),
h AS (SELECT *, sd * pow(n, -0.2) AS h FROM s),
g AS (SELECT TARGET, p.range::INTEGER AS point, lo - 3 * h + p.range * (hi - lo + 6 * h) / 199 AS a, n, h FROM h, range(200) p)
SELECT g.TARGET, g.point, g.a AS age, sum(exp(-((g.a - x.age) / g.h) * ((g.a - x.age) / g.h) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN x ON g.TARGET = x.TARGET GROUP BY g.TARGET, g.point, g.a, g.n, g.h
"""
