"""Applicants compared with known clients like them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import stack_columns
from riskframe.operators.ranks import ranked_values, value_at
from riskframe.plans.features import SERVED_FEATURES, SERVING_FEATURES_SQL, serving_frame
from riskframe.session import written
from riskframe.sources import tables as tb

KEY = tb.ENTITY_KEY
# Clients who agree in these columns are peers.
PEER_COLUMNS = ["NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE"]


def placed_among_peers(asked: DataFrame, known: DataFrame, key: str, peer_columns: list[str], features: list[str]) -> DataFrame:
    """Each row of ``asked`` and feature: its value, the peers in ``known`` with a value, their median and its percentile.

    Peers are the rows of ``known`` that agree exactly in ``peer_columns``. The percentile is
    the share of peers with a lower value, equal ones counting half. Values are ranked once
    for all rows that ask, so the work grows with both tables and not with their product.
    """
    group = [*peer_columns, "feature"]
    wide = stack_columns(asked, [key, *peer_columns], features, "feature", "value", "double")
    values = stack_columns(known, peer_columns, features, "feature", "value", "double").withColumn("known", F.lit(True))
    ranked = written(asked.sparkSession, ranked_values(values.unionByName(wide.drop(key).withColumn("known", F.lit(False))), group, "value", F.col("known")),
                     "peer_values")
    totals = ranked.groupBy(*group).agg(F.sum("n").alias("peers"))
    lower, upper = F.floor((F.col("peers") - 1) / 2), F.floor(F.col("peers") / 2)
    about = ranked.join(totals, group).groupBy(*group).agg(
        F.max("peers").alias("peers"), ((value_at(lower, "value") + value_at(upper, "value")) / 2).alias("peer_median"))
    placed = wide.join(about, group, "left").join(ranked, [*group, "value"], "left")
    peers = F.coalesce("peers", F.lit(0))
    return placed.select(key, "feature", "value", peers.alias("peers"), "peer_median",
                         F.when(peers > 0, (F.col("below") + F.col("n") / 2) / peers).alias("percentile"))


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every unlabelled applicant stands among known clients of the same income and education type, per served feature.

    An adviser reads from it why an applicant was scored high or low: which features are far
    from what is usual among comparable clients.
    """
    served = written(spark, serving_frame(spark, data_dir), "served_features")
    groups = lambda table: served.join(tb.read_raw(spark, data_dir, table).select(KEY, *PEER_COLUMNS), KEY)
    return placed_among_peers(groups(tb.APPLICATION_TEST), groups(tb.APPLICATION_TRAIN), KEY, PEER_COLUMNS, SERVED_FEATURES)


PEER_COMPARISON_SQL = f"""
WITH served AS ({SERVING_FEATURES_SQL}),
long AS (SELECT * FROM (SELECT SK_ID_CURR, unnest([{", ".join(f"'{c}'" for c in SERVED_FEATURES)}]) AS feature,
                               unnest([{", ".join(SERVED_FEATURES)}]) AS value FROM served)),
known AS (SELECT NAME_INCOME_TYPE AS i, NAME_EDUCATION_TYPE AS e, feature, value FROM long JOIN application_train USING (SK_ID_CURR) WHERE value IS NOT NULL),
asked AS (SELECT SK_ID_CURR, NAME_INCOME_TYPE AS i, NAME_EDUCATION_TYPE AS e, feature, value FROM long JOIN application_test USING (SK_ID_CURR))
SELECT a.SK_ID_CURR, a.feature, any_value(a.value) AS value, count(k.value) AS peers, quantile_cont(k.value, 0.5) AS peer_median,
  CASE WHEN count(k.value) > 0 AND any_value(a.value) IS NOT NULL THEN
    (count(*) FILTER (WHERE k.value < a.value) + count(*) FILTER (WHERE k.value = a.value) / 2) / count(k.value) END AS percentile
FROM asked a LEFT JOIN known k ON a.i = k.i AND a.e = k.e AND a.feature = k.feature
GROUP BY a.SK_ID_CURR, a.feature
"""
