"""Feature jobs: per-row derivations, category shares, rollups and the joined matrices."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import text_columns
from riskframe.operators import encoding, profiling
from riskframe.operators.rollup import long_shares
from riskframe.plans import recipes
from riskframe.session import job_dir
from riskframe.sources import tables as tb

KEY = tb.ENTITY_KEY
LABEL = tb.LABEL

# History tables whose text columns become per-applicant shares.
SHARE_TABLES = [tb.BUREAU, tb.PREVIOUS_APPLICATION, tb.POS_CASH_BALANCE, tb.CREDIT_CARD_BALANCE]

# The 50 features the scoring model is served with, in serving order.
SERVED_FEATURES = [
    "EXT_SOURCE_2", "PAYMENT_RATE", "EXT_SOURCE_3", "DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_REGISTRATION",
    "DAYS_ID_PUBLISH", "ANNUITY_INCOME_PERCENT", "INSTAL_DBD_MEAN", "DAYS_LAST_PHONE_CHANGE", "AMT_ANNUITY",
    "ACTIVE_DAYS_CREDIT_UPDATE_MEAN", "REGION_POPULATION_RELATIVE", "INSTAL_DAYS_ENTRY_PAYMENT_MAX",
    "CLOSED_DAYS_CREDIT_MAX", "ACTIVE_DAYS_CREDIT_ENDDATE_MIN", "INSTAL_AMT_PAYMENT_MIN", "PREV_APP_CREDIT_PERC_VAR",
    "BURO_DAYS_CREDIT_VAR", "INSTAL_DBD_SUM", "INSTAL_DBD_MAX", "CLOSED_DAYS_CREDIT_ENDDATE_MAX",
    "BURO_AMT_CREDIT_MAX_OVERDUE_MEAN", "INCOME_PER_PERSON", "ACTIVE_DAYS_CREDIT_MAX", "CLOSED_AMT_CREDIT_SUM_MEAN",
    "PREV_HOUR_APPR_PROCESS_START_MEAN", "INSTAL_DAYS_ENTRY_PAYMENT_MEAN", "POS_NAME_CONTRACT_STATUS_Active_MEAN",
    "TOTALAREA_MODE", "CLOSED_DAYS_CREDIT_UPDATE_MEAN", "ACTIVE_AMT_CREDIT_SUM_DEBT_MEAN", "BURO_DAYS_CREDIT_MEAN",
    "PREV_CNT_PAYMENT_MEAN", "INSTAL_DAYS_ENTRY_PAYMENT_SUM", "CLOSED_AMT_CREDIT_SUM_SUM", "INSTAL_AMT_PAYMENT_MEAN",
    "PREV_APP_CREDIT_PERC_MEAN", "POS_MONTHS_BALANCE_SIZE", "INSTAL_DPD_MEAN", "PREV_AMT_ANNUITY_MIN",
    "PREV_AMT_ANNUITY_MEAN", "PREV_NAME_TYPE_SUITE_Unaccompanied_MEAN", "BURO_DAYS_CREDIT_ENDDATE_MIN",
    "HOUR_APPR_PROCESS_START", "INSTAL_AMT_INSTALMENT_MAX", "INSTAL_PAYMENT_PERC_VAR",
    "PREV_NAME_YIELD_GROUP_middle_MEAN", "PREV_RATE_DOWN_PAYMENT_MEAN", "APPROVED_AMT_DOWN_PAYMENT_MAX",
]

# The category shares among the served features: table -> {column: [(value, name)]}.
SERVED_POS_LEVELS = {"NAME_CONTRACT_STATUS": [("Active", "NAME_CONTRACT_STATUS_Active")]}
SERVED_PREV_LEVELS = {
    "NAME_TYPE_SUITE": [("Unaccompanied", "NAME_TYPE_SUITE_Unaccompanied")],
    "NAME_YIELD_GROUP": [("middle", "NAME_YIELD_GROUP_middle")],
}


def payment_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instalment payment: share paid, amount unpaid, days late and days early."""
    ins = recipes.installments_prepared(tb.read_table(spark, data_dir, tb.INSTALLMENTS_PAYMENTS))
    return ins.select(
        "SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT",
        "PAYMENT_PERC", "PAYMENT_DIFF", "DPD", "DBD",
    )


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each applicant's rows holding each value, per history table and text column (long form)."""
    parts = []
    for t in SHARE_TABLES:
        df = tb.read_table(spark, data_dir, t)
        cols = text_columns(df)
        if cols:
            s = long_shares(df, KEY, cols)
            parts.append(s.select(F.lit(t).alias("table_name"), KEY, "column_name", "value", "share"))
    return reduce(DataFrame.unionByName, parts)


def bureau_balance_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly status shares per bureau record, averaged without weights over each applicant's records.

    Records without balance rows are skipped; balance rows of unknown records
    are ignored. Two shuffles: by record for the per-record shares, then by
    applicant for the means.
    """
    bureau = tb.read_table(spark, data_dir, tb.BUREAU).select(KEY, "SK_ID_BUREAU").filter(F.col(KEY).isNotNull())
    bb = tb.read_table(spark, data_dir, tb.BUREAU_BALANCE)
    per_record = long_shares(bb, "SK_ID_BUREAU", ["STATUS"])
    with_rows = bb.filter(F.col("SK_ID_BUREAU").isNotNull()).select("SK_ID_BUREAU").distinct()
    records = bureau.join(with_rows, "SK_ID_BUREAU", "left_semi")
    n_records = records.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_records"))
    sums = (
        records.join(per_record, "SK_ID_BUREAU")
        .groupBy(KEY, F.col("value").alias("STATUS"))
        .agg(F.sum("share").alias("s"))
    )
    out = sums.join(n_records, KEY)
    return out.select(KEY, "STATUS", (F.col("s") / F.col("n_records")).alias("share"))


def application_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned age and employment days, the employment sentinel flag and five ratios per application."""
    apps = recipes.application_derived(tb.read_applications(spark, data_dir))
    return apps.select(
        KEY, "DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_EMPLOYED_ANOM", "CREDIT_INCOME_PERCENT", "ANNUITY_INCOME_PERCENT",
        "DAYS_EMPLOYED_PERCENT", "INCOME_PER_PERSON", "PAYMENT_RATE",
    )


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-of-sale and cash loan balance statistics per applicant."""
    return recipes.pos_cash_features(tb.read_table(spark, data_dir, tb.POS_CASH_BALANCE))


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalment payment statistics per applicant: lateness, early payment, shortfall and paid share."""
    return recipes.installment_features(tb.read_table(spark, data_dir, tb.INSTALLMENTS_PAYMENTS))


def serving_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 served features for every application, as a lazy plan.

    Only the aggregates the served list names survive column pruning, so the
    rollups compute a few dozen statistics rather than the full matrix.
    """
    apps = recipes.application_derived(tb.read_applications(spark, data_dir))
    bureau = recipes.bureau_features(
        tb.read_table(spark, data_dir, tb.BUREAU), tb.read_table(spark, data_dir, tb.BUREAU_BALANCE)
    )
    prev = recipes.previous_features(tb.read_table(spark, data_dir, tb.PREVIOUS_APPLICATION), SERVED_PREV_LEVELS)
    pos = recipes.pos_cash_features(tb.read_table(spark, data_dir, tb.POS_CASH_BALANCE), SERVED_POS_LEVELS)
    ins = recipes.installment_features(tb.read_table(spark, data_dir, tb.INSTALLMENTS_PAYMENTS))
    joined = apps.select(KEY, *[c for c in SERVED_FEATURES if c in apps.columns])
    for side in (bureau, prev, pos, ins):
        wanted = [c for c in SERVED_FEATURES if c in side.columns]
        joined = joined.join(side.select(KEY, *wanted), KEY, "left")
    out = joined.select(KEY, *[F.col(c).cast("double").alias(c) for c in SERVED_FEATURES])
    return recipes.null_infinities(out)


def serving_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the served feature table keyed by applicant and return it as written."""
    path = os.path.join(out_dir or job_dir(spark, "serving_features"), "serving_features")
    serving_frame(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def feature_matrix_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full preparation plan: one wide row per application.

    Applications are stacked, degenerate columns dropped (but for those that other
    features are derived from), text columns encoded
    (0/1 codes or indicators), age, employment and ratio features derived, and
    every history table rolled up and left-joined on the applicant key. The
    vocabularies and the degenerate-column decision are small fitted results
    collected once; everything else stays one lazy Spark plan. Infinite values
    become NULL at the end.
    """
    apps = tb.read_applications(spark, data_dir)
    degenerate = profiling.degenerate_columns(apps, exclude=[KEY, LABEL]).filter(~F.col("kept"))
    drop = [r["column_name"] for r in degenerate.collect() if r["column_name"] not in recipes.application_inputs()]
    apps = apps.drop(*drop)
    codes, levels = encoding.fit_encoding(apps, text_columns(apps))
    apps = encoding.apply_encoding(recipes.application_derived(apps), codes, levels)

    bureau_df = tb.read_table(spark, data_dir, tb.BUREAU)
    balance_df = tb.read_table(spark, data_dir, tb.BUREAU_BALANCE)
    prev_df = tb.read_table(spark, data_dir, tb.PREVIOUS_APPLICATION)
    pos_df = tb.read_table(spark, data_dir, tb.POS_CASH_BALANCE)
    sides = [
        recipes.bureau_features(
            bureau_df, balance_df, recipes.fit_levels(bureau_df, [KEY]), recipes.fit_levels(balance_df)
        ),
        recipes.previous_features(prev_df, recipes.fit_levels(prev_df, [KEY])),
        recipes.pos_cash_features(pos_df, recipes.fit_levels(pos_df, [KEY])),
        recipes.installment_features(tb.read_table(spark, data_dir, tb.INSTALLMENTS_PAYMENTS)),
        recipes.credit_card_features(tb.read_table(spark, data_dir, tb.CREDIT_CARD_BALANCE)),
    ]
    joined = apps
    for side in sides:
        joined = joined.join(side, KEY, "left")
    return recipes.null_infinities(joined)


def feature_matrix_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and percentage of every column of the applicant feature matrix.

    The matrix is where feature selection drops columns with half or more
    missing, so this is the profile that decision reads. One aggregation over
    all columns in a single pass.
    """
    return profiling.missing_percentages(feature_matrix_frame(spark, data_dir))


def build_feature_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole preparation job: build the wide feature matrix, write it as Parquet and return it as written."""
    path = os.path.join(out_dir or job_dir(spark, "build_feature_matrix"), "feature_matrix")
    feature_matrix_frame(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


# Reference SQL: per-payment derivations, with NaN read as NULL.
_PAYMENTS_SQL = """
WITH i AS (
  SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER,
    CASE WHEN isnan(NUM_INSTALMENT_VERSION) THEN NULL ELSE NUM_INSTALMENT_VERSION END AS v,
    CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END AS due,
    CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END AS paid_day,
    CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS owed,
    CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS paid
  FROM installments_payments),
p AS (
  SELECT *,
    CASE WHEN paid IS NULL OR owed IS NULL THEN NULL
         WHEN owed = 0 AND paid > 0 THEN 'Infinity'::DOUBLE WHEN owed = 0 AND paid < 0 THEN '-Infinity'::DOUBLE
         WHEN owed = 0 THEN NULL ELSE paid / owed END AS PAYMENT_PERC,
    owed - paid AS PAYMENT_DIFF,
    CASE WHEN paid_day - due > 0 THEN paid_day - due ELSE 0.0 END AS DPD,
    CASE WHEN due - paid_day > 0 THEN due - paid_day ELSE 0.0 END AS DBD
  FROM i)
"""

PAYMENT_DELAYS_SQL = _PAYMENTS_SQL + """
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER, due AS DAYS_INSTALMENT, paid_day AS DAYS_ENTRY_PAYMENT,
  PAYMENT_PERC, PAYMENT_DIFF, DPD, DBD FROM p
"""

POS_CASH_FEATURES_SQL = """
SELECT SK_ID_CURR,
  max(MONTHS_BALANCE)::DOUBLE AS POS_MONTHS_BALANCE_MAX, avg(MONTHS_BALANCE) AS POS_MONTHS_BALANCE_MEAN,
  count(*) AS POS_MONTHS_BALANCE_SIZE, max(SK_DPD)::DOUBLE AS POS_SK_DPD_MAX, avg(SK_DPD) AS POS_SK_DPD_MEAN,
  max(SK_DPD_DEF)::DOUBLE AS POS_SK_DPD_DEF_MAX, avg(SK_DPD_DEF) AS POS_SK_DPD_DEF_MEAN, count(*) AS POS_COUNT
FROM pos_cash_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""

APPLICATION_DERIVED_FEATURES_SQL = """
WITH a AS (
  SELECT SK_ID_CURR, DAYS_BIRTH, DAYS_EMPLOYED,
    CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS credit,
    CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS income,
    CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS annuity,
    CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS family
  FROM (SELECT SK_ID_CURR, DAYS_BIRTH, DAYS_EMPLOYED, AMT_CREDIT, AMT_INCOME_TOTAL, AMT_ANNUITY, CNT_FAM_MEMBERS FROM application_train
        UNION ALL
        SELECT SK_ID_CURR, DAYS_BIRTH, DAYS_EMPLOYED, AMT_CREDIT, AMT_INCOME_TOTAL, AMT_ANNUITY, CNT_FAM_MEMBERS FROM application_test)),
b AS (SELECT *, abs(DAYS_BIRTH) AS age_days, CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS employed FROM a)
SELECT SK_ID_CURR, age_days AS DAYS_BIRTH, employed AS DAYS_EMPLOYED,
  CASE WHEN DAYS_EMPLOYED = 365243 THEN 1 ELSE 0 END::INTEGER AS DAYS_EMPLOYED_ANOM,
  CASE WHEN credit IS NULL OR income IS NULL THEN NULL WHEN income = 0 AND credit > 0 THEN 'Infinity'::DOUBLE
       WHEN income = 0 AND credit < 0 THEN '-Infinity'::DOUBLE WHEN income = 0 THEN NULL ELSE credit / income END AS CREDIT_INCOME_PERCENT,
  CASE WHEN annuity IS NULL OR income IS NULL THEN NULL WHEN income = 0 AND annuity > 0 THEN 'Infinity'::DOUBLE
       WHEN income = 0 AND annuity < 0 THEN '-Infinity'::DOUBLE WHEN income = 0 THEN NULL ELSE annuity / income END AS ANNUITY_INCOME_PERCENT,
  CASE WHEN employed IS NULL OR age_days IS NULL THEN NULL WHEN age_days = 0 AND employed > 0 THEN 'Infinity'::DOUBLE
       WHEN age_days = 0 AND employed < 0 THEN '-Infinity'::DOUBLE WHEN age_days = 0 THEN NULL ELSE employed / age_days END AS DAYS_EMPLOYED_PERCENT,
  CASE WHEN income IS NULL OR family IS NULL THEN NULL WHEN family = 0 AND income > 0 THEN 'Infinity'::DOUBLE
       WHEN family = 0 AND income < 0 THEN '-Infinity'::DOUBLE WHEN family = 0 THEN NULL ELSE income / family END AS INCOME_PER_PERSON,
  CASE WHEN annuity IS NULL OR credit IS NULL THEN NULL WHEN credit = 0 AND annuity > 0 THEN 'Infinity'::DOUBLE
       WHEN credit = 0 AND annuity < 0 THEN '-Infinity'::DOUBLE WHEN credit = 0 THEN NULL ELSE annuity / credit END AS PAYMENT_RATE
FROM b
"""

BUREAU_BALANCE_SHARES_SQL = """
WITH bb AS (SELECT * FROM bureau_balance WHERE SK_ID_BUREAU IN (SELECT SK_ID_BUREAU FROM bureau)),
tot AS (SELECT SK_ID_BUREAU, count(*) AS n FROM bb GROUP BY SK_ID_BUREAU),
per AS (SELECT SK_ID_BUREAU, STATUS, count(*) * 1.0 / any_value(n) AS s FROM bb JOIN tot USING (SK_ID_BUREAU)
        WHERE STATUS IS NOT NULL GROUP BY SK_ID_BUREAU, STATUS),
rec AS (SELECT b.SK_ID_CURR, b.SK_ID_BUREAU FROM bureau b JOIN tot USING (SK_ID_BUREAU) WHERE b.SK_ID_CURR IS NOT NULL),
nrec AS (SELECT SK_ID_CURR, count(*) AS k FROM rec GROUP BY SK_ID_CURR)
SELECT rec.SK_ID_CURR, per.STATUS, sum(per.s) / any_value(nrec.k) AS share
FROM rec JOIN per USING (SK_ID_BUREAU) JOIN nrec USING (SK_ID_CURR) GROUP BY rec.SK_ID_CURR, per.STATUS
"""

# Text columns of each history table whose shares category_shares reports.
_SHARE_COLUMNS = {
    "bureau": ["CREDIT_ACTIVE", "CREDIT_CURRENCY", "CREDIT_TYPE"],
    "previous_application": [
        "NAME_CONTRACT_TYPE", "WEEKDAY_APPR_PROCESS_START", "FLAG_LAST_APPL_PER_CONTRACT", "NAME_CASH_LOAN_PURPOSE",
        "NAME_CONTRACT_STATUS", "NAME_PAYMENT_TYPE", "CODE_REJECT_REASON", "NAME_TYPE_SUITE", "NAME_CLIENT_TYPE",
        "NAME_GOODS_CATEGORY", "NAME_PORTFOLIO", "CHANNEL_TYPE", "NAME_YIELD_GROUP", "PRODUCT_COMBINATION",
    ],
    "pos_cash_balance": ["NAME_CONTRACT_STATUS"],
    "credit_card_balance": ["NAME_CONTRACT_STATUS"],
}

CATEGORY_SHARES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, SK_ID_CURR, '{c}' AS column_name, {c} AS value, "
    f"count(*) * 1.0 / any_value(n) AS share FROM {t} "
    f"JOIN (SELECT SK_ID_CURR, count(*) AS n FROM {t} GROUP BY SK_ID_CURR) USING (SK_ID_CURR) "
    f"WHERE {c} IS NOT NULL AND SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR, {c}"
    for t, cols in _SHARE_COLUMNS.items()
    for c in cols
)


def _stat_sql(col: str, stat: str) -> str:
    if stat == "nunique":
        return f"count(DISTINCT {col})"
    col = f"CAST({col} AS DOUBLE)"
    if stat == "sum":
        return f"CASE WHEN isnan(coalesce(sum({col}), 0)) THEN NULL ELSE coalesce(sum({col}), 0) END"
    fn = {"min": "min", "max": "max", "mean": "avg", "var": "var_samp"}[stat]
    return f"CASE WHEN isnan({fn}({col})) THEN NULL ELSE {fn}({col}) END"


# Columns of the per-payment derivations and the statistics the applicant rollup takes of them.
_INSTALMENT_STATS = [
    ("v", "NUM_INSTALMENT_VERSION", ["nunique"]),
    ("DPD", "DPD", ["max", "mean", "sum"]),
    ("DBD", "DBD", ["max", "mean", "sum"]),
    ("owed", "AMT_INSTALMENT", ["max", "mean", "sum"]),
    ("paid_day", "DAYS_ENTRY_PAYMENT", ["max", "mean", "sum"]),
    ("PAYMENT_PERC", "PAYMENT_PERC", ["max", "mean", "sum", "var"]),
    ("PAYMENT_DIFF", "PAYMENT_DIFF", ["max", "mean", "sum", "var"]),
    ("paid", "AMT_PAYMENT", ["min", "max", "mean", "sum"]),
]

INSTALLMENT_FEATURES_SQL = (
    _PAYMENTS_SQL
    + "SELECT SK_ID_CURR, "
    + ", ".join(
        f"{_stat_sql(col, stat)} AS INSTAL_{name}_{stat.upper()}" for col, name, stats in _INSTALMENT_STATS for stat in stats
    )
    + ", count(*) AS INSTAL_COUNT FROM p WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR"
)


def _n(col: str) -> str:
    return f"CASE WHEN isnan({col}::DOUBLE) THEN NULL ELSE {col}::DOUBLE END"


def _seg(stat: str, col: str, cond: str | None) -> str:
    x = _n(col) if cond is None else f"CASE WHEN {cond} THEN {_n(col)} END"
    if stat == "sum":
        e = f"coalesce(sum({x}), 0)"
        return e if cond is None else f"CASE WHEN count(*) FILTER (WHERE {cond}) > 0 THEN {e} END"
    fn = {"min": "min", "max": "max", "mean": "avg", "var": "var_samp"}[stat]
    return f"{fn}({x})"


# Served features computed from each history table: (output name, statistic, column, segment condition).
_SERVED_BUREAU = [
    ("ACTIVE_DAYS_CREDIT_UPDATE_MEAN", "mean", "DAYS_CREDIT_UPDATE", "CREDIT_ACTIVE = 'Active'"),
    ("CLOSED_DAYS_CREDIT_MAX", "max", "DAYS_CREDIT", "CREDIT_ACTIVE = 'Closed'"),
    ("ACTIVE_DAYS_CREDIT_ENDDATE_MIN", "min", "DAYS_CREDIT_ENDDATE", "CREDIT_ACTIVE = 'Active'"),
    ("BURO_DAYS_CREDIT_VAR", "var", "DAYS_CREDIT", None),
    ("CLOSED_DAYS_CREDIT_ENDDATE_MAX", "max", "DAYS_CREDIT_ENDDATE", "CREDIT_ACTIVE = 'Closed'"),
    ("BURO_AMT_CREDIT_MAX_OVERDUE_MEAN", "mean", "AMT_CREDIT_MAX_OVERDUE", None),
    ("ACTIVE_DAYS_CREDIT_MAX", "max", "DAYS_CREDIT", "CREDIT_ACTIVE = 'Active'"),
    ("CLOSED_AMT_CREDIT_SUM_MEAN", "mean", "AMT_CREDIT_SUM", "CREDIT_ACTIVE = 'Closed'"),
    ("CLOSED_DAYS_CREDIT_UPDATE_MEAN", "mean", "DAYS_CREDIT_UPDATE", "CREDIT_ACTIVE = 'Closed'"),
    ("ACTIVE_AMT_CREDIT_SUM_DEBT_MEAN", "mean", "AMT_CREDIT_SUM_DEBT", "CREDIT_ACTIVE = 'Active'"),
    ("BURO_DAYS_CREDIT_MEAN", "mean", "DAYS_CREDIT", None),
    ("CLOSED_AMT_CREDIT_SUM_SUM", "sum", "AMT_CREDIT_SUM", "CREDIT_ACTIVE = 'Closed'"),
    ("BURO_DAYS_CREDIT_ENDDATE_MIN", "min", "DAYS_CREDIT_ENDDATE", None),
]
_SERVED_PREVIOUS = [
    ("PREV_APP_CREDIT_PERC_VAR", "var", "APP_CREDIT_PERC", None),
    ("PREV_HOUR_APPR_PROCESS_START_MEAN", "mean", "HOUR_APPR_PROCESS_START", None),
    ("PREV_CNT_PAYMENT_MEAN", "mean", "CNT_PAYMENT", None),
    ("PREV_APP_CREDIT_PERC_MEAN", "mean", "APP_CREDIT_PERC", None),
    ("PREV_AMT_ANNUITY_MIN", "min", "AMT_ANNUITY", None),
    ("PREV_AMT_ANNUITY_MEAN", "mean", "AMT_ANNUITY", None),
    ("PREV_RATE_DOWN_PAYMENT_MEAN", "mean", "RATE_DOWN_PAYMENT", None),
    ("APPROVED_AMT_DOWN_PAYMENT_MAX", "max", "AMT_DOWN_PAYMENT", "NAME_CONTRACT_STATUS = 'Approved'"),
]
_SERVED_INSTALMENT = [
    ("INSTAL_DBD_MEAN", "mean", "DBD"), ("INSTAL_DAYS_ENTRY_PAYMENT_MAX", "max", "paid_day"),
    ("INSTAL_AMT_PAYMENT_MIN", "min", "paid"), ("INSTAL_DBD_SUM", "sum", "DBD"), ("INSTAL_DBD_MAX", "max", "DBD"),
    ("INSTAL_DAYS_ENTRY_PAYMENT_MEAN", "mean", "paid_day"), ("INSTAL_DAYS_ENTRY_PAYMENT_SUM", "sum", "paid_day"),
    ("INSTAL_AMT_PAYMENT_MEAN", "mean", "paid"), ("INSTAL_DPD_MEAN", "mean", "DPD"),
    ("INSTAL_AMT_INSTALMENT_MAX", "max", "owed"), ("INSTAL_PAYMENT_PERC_VAR", "var", "PAYMENT_PERC"),
]

SERVING_FEATURES_SQL = (
    _PAYMENTS_SQL.rstrip()
    + """,
apps AS (""" + APPLICATION_DERIVED_FEATURES_SQL + """),
raw AS (SELECT SK_ID_CURR, EXT_SOURCE_2, EXT_SOURCE_3, DAYS_REGISTRATION, DAYS_ID_PUBLISH, DAYS_LAST_PHONE_CHANGE, AMT_ANNUITY,
               REGION_POPULATION_RELATIVE, TOTALAREA_MODE, HOUR_APPR_PROCESS_START FROM application_train
        UNION ALL SELECT SK_ID_CURR, EXT_SOURCE_2, EXT_SOURCE_3, DAYS_REGISTRATION, DAYS_ID_PUBLISH, DAYS_LAST_PHONE_CHANGE,
               AMT_ANNUITY, REGION_POPULATION_RELATIVE, TOTALAREA_MODE, HOUR_APPR_PROCESS_START FROM application_test),
bur AS (SELECT SK_ID_CURR, """
    + ", ".join(f"{_seg(s, c, cond)} AS {name}" for name, s, c, cond in _SERVED_BUREAU)
    + """ FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR),
prv AS (SELECT SK_ID_CURR, """
    + ", ".join(f"{_seg(s, c, cond)} AS {name}" for name, s, c, cond in _SERVED_PREVIOUS)
    + """, avg(CASE WHEN NAME_TYPE_SUITE IS NOT DISTINCT FROM 'Unaccompanied' THEN 1.0 ELSE 0.0 END) AS PREV_NAME_TYPE_SUITE_Unaccompanied_MEAN,
        avg(CASE WHEN NAME_YIELD_GROUP IS NOT DISTINCT FROM 'middle' THEN 1.0 ELSE 0.0 END) AS PREV_NAME_YIELD_GROUP_middle_MEAN
      FROM (SELECT *, CASE WHEN AMT_APPLICATION IS NULL OR AMT_CREDIT IS NULL OR isnan(AMT_APPLICATION) OR isnan(AMT_CREDIT) THEN NULL
                           WHEN AMT_CREDIT = 0 AND AMT_APPLICATION > 0 THEN 'Infinity'::DOUBLE
                           WHEN AMT_CREDIT = 0 AND AMT_APPLICATION < 0 THEN '-Infinity'::DOUBLE
                           WHEN AMT_CREDIT = 0 THEN NULL ELSE AMT_APPLICATION / AMT_CREDIT END AS APP_CREDIT_PERC
            FROM previous_application) WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR),
pos AS (SELECT SK_ID_CURR, avg(CASE WHEN NAME_CONTRACT_STATUS IS NOT DISTINCT FROM 'Active' THEN 1.0 ELSE 0.0 END) AS POS_NAME_CONTRACT_STATUS_Active_MEAN,
               count(*)::DOUBLE AS POS_MONTHS_BALANCE_SIZE FROM pos_cash_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR),
ins AS (SELECT SK_ID_CURR, """
    + ", ".join(f"{_seg(s, c, None)} AS {name}" for name, s, c in _SERVED_INSTALMENT)
    + """ FROM p WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR),
j AS (SELECT * FROM apps JOIN raw USING (SK_ID_CURR) LEFT JOIN bur USING (SK_ID_CURR) LEFT JOIN prv USING (SK_ID_CURR)
      LEFT JOIN pos USING (SK_ID_CURR) LEFT JOIN ins USING (SK_ID_CURR))
SELECT SK_ID_CURR, """
    + ", ".join(
        f"CASE WHEN isnan({c}::DOUBLE) OR isinf({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS {c}" for c in SERVED_FEATURES
    )
    + " FROM j"
)
