"""Correlation and feature-pruning jobs over the application table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from riskframe.functions.columns import numeric_columns
from riskframe.operators import correlation
from riskframe.sources import tables as tb

KEY = tb.ENTITY_KEY
LABEL = tb.LABEL

# The external credit scores used as anchors.
ANCHORS = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_table(spark, data_dir, tb.APPLICATION_TRAIN)


def target_correlations(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Pearson r of each numeric column with the default label: the k highest and k lowest."""
    apps = _apps(spark, data_dir)
    corrs = correlation.correlations_with(apps, LABEL, numeric_columns(apps, [KEY, LABEL]))
    return correlation.top_and_bottom(corrs, k)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation and row count of every pair of numeric columns (label included)."""
    apps = _apps(spark, data_dir)
    return correlation.pair_correlations_wide(apps, numeric_columns(apps, [KEY]))


def anchor_correlations(spark: SparkSession, data_dir: str, cutoff: float = 0.2) -> DataFrame:
    """For each external score, the numeric columns with |r| above ``cutoff``, strongest first."""
    apps = _apps(spark, data_dir)
    cols = numeric_columns(apps, [KEY])
    pairs = [(a, c) for a in ANCHORS for c in cols if c != a]
    pc = correlation.pair_correlations(apps, pairs).filter(F.abs(F.col("corr")) > cutoff)
    w = Window.partitionBy("feature_a").orderBy(F.abs(F.col("corr")).desc(), F.col("feature_b"))
    return pc.select(
        F.col("feature_a").alias("anchor"), F.row_number().over(w).cast("int").alias("rank"),
        F.col("feature_b").alias("feature"), "corr",
    )


def _correlated_pairs(apps: DataFrame, cutoff: float) -> DataFrame:
    pc = correlation.pair_correlations_wide(apps, numeric_columns(apps, [KEY, LABEL]))
    return pc.filter(F.abs(F.col("corr")) > cutoff).select("feature_a", "feature_b", "corr")


def correlated_pairs(spark: SparkSession, data_dir: str, cutoff: float = 0.7) -> DataFrame:
    """Unordered pairs of numeric features with |r| above ``cutoff``; the earlier column first."""
    return _correlated_pairs(_apps(spark, data_dir), cutoff)


def prune_correlated(spark: SparkSession, data_dir: str, cutoff: float = 0.7) -> DataFrame:
    """Drop the less important member of every correlated pair, |r with the label| standing in for importance."""
    apps = _apps(spark, data_dir)
    feats = numeric_columns(apps, [KEY, LABEL])
    imp = correlation.correlations_with(apps, LABEL, feats).select(
        "feature", F.coalesce(F.abs(F.col("corr")), F.lit(0.0)).alias("importance")
    )
    return correlation.prune_by_importance(imp, _correlated_pairs(apps, cutoff))


# Numeric application columns in file order, for the reference SQL.
_NUMERIC = [
    "TARGET", "CNT_CHILDREN", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "REGION_POPULATION_RELATIVE",
    "DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_REGISTRATION", "DAYS_ID_PUBLISH", "OWN_CAR_AGE", "FLAG_MOBIL", "FLAG_DOCUMENT_2",
    "CNT_FAM_MEMBERS", "REGION_RATING_CLIENT", "HOUR_APPR_PROCESS_START", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3",
    "TOTALAREA_MODE", "DAYS_LAST_PHONE_CHANGE", "AMT_REQ_CREDIT_BUREAU_YEAR",
]


def _pair_sql(a: str, b: str) -> str:
    both = f"isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE)"
    return (
        f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
        f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND var_pop({a}::DOUBLE) FILTER (WHERE {both}) > 0 "
        f"AND var_pop({b}::DOUBLE) FILTER (WHERE {both}) > 0 THEN corr({b}::DOUBLE, {a}::DOUBLE) FILTER (WHERE {both}) END AS corr, "
        f"count(*) FILTER (WHERE {both}) AS n FROM application_train"
    )


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    _pair_sql(_NUMERIC[i], _NUMERIC[j]) for i in range(len(_NUMERIC)) for j in range(i + 1, len(_NUMERIC))
)

CORRELATED_PAIRS_SQL = (
    "SELECT feature_a, feature_b, corr FROM ("
    + " UNION ALL ".join(
        _pair_sql(_NUMERIC[i], _NUMERIC[j]) for i in range(1, len(_NUMERIC)) for j in range(i + 1, len(_NUMERIC))
    )
    + ") WHERE abs(corr) > 0.7"
)

TARGET_CORRELATIONS_SQL = (
    "WITH c AS (SELECT feature_a AS feature, corr FROM ("
    + " UNION ALL ".join(_pair_sql(c, "TARGET") for c in _NUMERIC[1:])
    + ") WHERE corr IS NOT NULL) "
    "SELECT side, rank::INTEGER AS rank, feature, corr FROM ("
    "SELECT 'top' AS side, row_number() OVER (ORDER BY corr DESC, feature) AS rank, feature, corr FROM c "
    "UNION ALL SELECT 'bottom', row_number() OVER (ORDER BY corr ASC, feature), feature, corr FROM c) WHERE rank <= 15"
)

ANCHOR_CORRELATIONS_SQL = (
    "WITH c AS ("
    + " UNION ALL ".join(_pair_sql(a, c) for a in ANCHORS for c in _NUMERIC if c != a)
    + ") SELECT feature_a AS anchor, row_number() OVER (PARTITION BY feature_a ORDER BY abs(corr) DESC, feature_b)::INTEGER AS rank, "
    "feature_b AS feature, corr FROM c WHERE abs(corr) > 0.2"
)

PRUNE_CORRELATED_SQL = (
    "WITH imp AS (SELECT feature_a AS feature, coalesce(abs(corr), 0) AS importance FROM ("
    + " UNION ALL ".join(_pair_sql(c, "TARGET") for c in _NUMERIC[1:])
    + ")), o AS (SELECT feature, importance, row_number() OVER (ORDER BY importance DESC, feature) AS ord FROM imp), "
    "p AS (" + CORRELATED_PAIRS_SQL + "), "
    "marked AS (SELECT DISTINCT CASE WHEN oa.ord > ob.ord THEN p.feature_a ELSE p.feature_b END AS feature "
    "FROM p JOIN o oa ON oa.feature = p.feature_a JOIN o ob ON ob.feature = p.feature_b) "
    "SELECT feature, importance, feature NOT IN (SELECT feature FROM marked) AS kept FROM o"
)
