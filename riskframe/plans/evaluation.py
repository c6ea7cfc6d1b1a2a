"""Evaluation jobs: decisions, costs, metrics, thresholds and AUC of default scores.

Until a model is trained, the jobs evaluate a stand-in score: one minus the
second external credit score, rounded half-up to three decimals. It ranks
applicants the way the external bureau does and gives every evaluation a
realistic, reproducible input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import metrics, preparation
from riskframe.sources import tables as tb

KEY = tb.ENTITY_KEY
LABEL = tb.LABEL
THRESHOLD = 0.5
BETA = 2.0


def stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(SK_ID_CURR, score, label): labelled applications with an external score, score = round(1 - EXT_SOURCE_2, 3)."""
    apps = tb.labelled_applications(spark, data_dir).filter(F.col("EXT_SOURCE_2").isNotNull())
    score = F.round(F.lit(1).cast("decimal(20,6)") - F.col("EXT_SOURCE_2").cast("decimal(30,20)"), 3).cast("decimal(10,3)")
    return apps.select(KEY, score.alias("score"), F.col(LABEL).alias("label"))


def _predicted(threshold: float):
    return F.col("score") >= metrics.decimal_threshold(threshold)


def confusion_counts(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """tn, fp, fn, tp of the stand-in scores at ``threshold``."""
    counts = metrics.confusion_counts(stand_in_scores(spark, data_dir), "label", _predicted(threshold))
    return counts.select(F.lit(float(threshold)).alias("threshold"), "tn", "fp", "fn", "tp")


STAND_IN_SQL = """
WITH s AS (SELECT SK_ID_CURR, round(1 - EXT_SOURCE_2::DECIMAL(30,20), 3) AS score, TARGET AS label
           FROM application_train WHERE TARGET IS NOT NULL AND EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2)),
c AS (SELECT count(*) FILTER (WHERE label = 0 AND score < 0.5) AS tn, count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
             count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn, count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp FROM s)
"""

CONFUSION_COUNTS_SQL = STAND_IN_SQL + "SELECT 0.5::DOUBLE AS threshold, tn, fp, fn, tp FROM c"


def business_cost(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD,
                  fp_weight: float = metrics.FP_WEIGHT, fn_weight: float = metrics.FN_WEIGHT) -> DataFrame:
    """fp, fn, n and (fp * fp_weight + fn * fn_weight) / n of the stand-in decisions."""
    counts = metrics.confusion_counts(stand_in_scores(spark, data_dir), "label", _predicted(threshold))
    return metrics.business_cost(counts, fp_weight, fn_weight)


BUSINESS_COST_SQL = STAND_IN_SQL + """
SELECT fp, fn, tn + fp + fn + tp AS n, CASE WHEN tn + fp + fn + tp = 0 THEN 0 ELSE (fp * 1.0 + fn * 10.0) / (tn + fp + fn + tp) END AS custom_cost FROM c"""


def classification_metrics(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD, beta: float = BETA) -> DataFrame:
    """Accuracy, precision, recall, specificity, F1, F-beta and cost of the stand-in decisions."""
    counts = metrics.confusion_counts(stand_in_scores(spark, data_dir), "label", _predicted(threshold))
    m = metrics.metric_columns(beta)
    return counts.select(*[m[c].alias(c) for c in ("accuracy", "precision", "recall", "specificity", "f1", "fbeta", "custom_cost")])


CLASSIFICATION_METRICS_SQL = STAND_IN_SQL + """
SELECT CASE WHEN tn+fp+fn+tp = 0 THEN 0 ELSE (tp + tn) / (tn+fp+fn+tp) END AS accuracy,
       CASE WHEN tp+fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp+fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN tn+fp = 0 THEN 0 ELSE tn / (tn + fp) END AS specificity,
       CASE WHEN 2*tp+fp+fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN 5*tp+4*fn+fp = 0 THEN 0 ELSE 5 * tp / (5 * tp + 4 * fn + fp) END AS fbeta,
       CASE WHEN tn+fp+fn+tp = 0 THEN 0 ELSE (fp + 10 * fn) / (tn+fp+fn+tp) END AS custom_cost FROM c"""


def hard_label_auc(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """ROC and precision-recall areas of the 0/1 stand-in decisions."""
    counts = metrics.confusion_counts(stand_in_scores(spark, data_dir), "label", _predicted(threshold))
    return metrics.hard_label_areas(counts)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and eight metrics of the stand-in scores at thresholds 0.10 to 0.99."""
    return metrics.threshold_sweep(stand_in_scores(spark, data_dir), "score", "label", beta=BETA)


THRESHOLD_SWEEP_SQL = """
WITH s AS (SELECT round(1 - EXT_SOURCE_2::DECIMAL(30,20), 3) AS score, TARGET AS label
           FROM application_train WHERE TARGET IS NOT NULL AND EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2)),
g AS (SELECT k, (k::DECIMAL(10,2) / 100) AS t FROM range(10, 100) r(k)),
c AS (SELECT g.k, count(*) FILTER (WHERE label = 0 AND score < t) AS tn, count(*) FILTER (WHERE label = 0 AND score >= t) AS fp,
             count(*) FILTER (WHERE label = 1 AND score < t) AS fn, count(*) FILTER (WHERE label = 1 AND score >= t) AS tp
      FROM g, s GROUP BY g.k)
SELECT k / 100.0 AS threshold, tn, fp, fn, tp,
  CASE WHEN tn+fp+fn+tp = 0 THEN 0 ELSE (tp + tn) / (tn+fp+fn+tp) END AS accuracy,
  CASE WHEN tp+fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp+fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN tn+fp = 0 THEN 0 ELSE tn / (tn + fp) END AS specificity,
  CASE WHEN 2*tp+fp+fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
  ((CASE WHEN tp+fn = 0 THEN 0 ELSE tp / (tp + fn) END) + (CASE WHEN tn+fp = 0 THEN 0 ELSE tn / (tn + fp) END)) / 2 AS roc_auc,
  CASE WHEN 5*tp+4*fn+fp = 0 THEN 0 ELSE 5 * tp / (5 * tp + 4 * fn + fp) END AS fbeta,
  CASE WHEN tn+fp+fn+tp = 0 THEN 0 ELSE (fp + 10 * fn) / (tn+fp+fn+tp) END AS custom_cost
FROM c
"""


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cost-minimising threshold of the sweep (lowest on ties) and two grid neighbours on each side."""
    return metrics.best_threshold(threshold_sweep(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str, folds: int = 7) -> DataFrame:
    """Exact ROC AUC of the stand-in scores over all rows (fold 0) and per cross-validation fold."""
    scores = stand_in_scores(spark, data_dir)
    labelled = tb.labelled_applications(spark, data_dir).select(KEY, LABEL)
    assigned = preparation.assign_folds(labelled, KEY, folds).select(KEY, "fold")
    per_fold = scores.join(assigned, KEY)
    both = scores.withColumn("fold", F.lit(0)).unionByName(per_fold)
    out = metrics.exact_auc(both, "score", "label", ["fold"])
    grid = spark.range(0, folds + 1).select(F.col("id").cast("int").alias("fold"))
    out = grid.join(out, "fold", "left")
    return out.select(
        "fold", F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"), "auc",
    )

HARD_LABEL_AUC_SQL = STAND_IN_SQL + """
, m AS (SELECT tn, fp, fn, tp, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r,
              CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p,
              CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS spec,
              (tp + fn) / (tn + fp + fn + tp) AS q FROM c)
SELECT CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (r + spec) / 2 END AS roc_auc_hard,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN
         CASE WHEN tp + fp = 0 THEN (q + 1) / 2 ELSE (1 - r) * (q + p) / 2 + r * (p + 1) / 2 END END AS aucpr_hard
FROM m"""

BEST_THRESHOLD_SQL = """
WITH sweep AS (""" + THRESHOLD_SWEEP_SQL + """),
g AS (SELECT threshold, custom_cost, row_number() OVER (ORDER BY threshold) AS idx,
             row_number() OVER (ORDER BY custom_cost, threshold) AS rk FROM sweep),
b AS (SELECT idx AS best FROM g WHERE rk = 1)
SELECT (idx - best)::INTEGER AS offset, threshold, custom_cost, idx = best AS is_best FROM g, b WHERE abs(idx - best) <= 2
"""

ROC_AUC_SQL = """
WITH s AS (SELECT SK_ID_CURR, round(1 - EXT_SOURCE_2::DECIMAL(30,20), 3) AS score, TARGET AS label
           FROM application_train WHERE TARGET IS NOT NULL AND EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2)),
f AS (SELECT SK_ID_CURR, ((row_number() OVER (ORDER BY ('0x' || substr(md5('fold:1001:' || SK_ID_CURR::VARCHAR), 1, 8))::BIGINT
        / 4294967296.0, SK_ID_CURR) - 1) % 7 + 1)::INTEGER AS fold FROM application_train WHERE TARGET IS NOT NULL),
g AS (SELECT 0 AS fold, score, label FROM s UNION ALL SELECT f.fold, s.score, s.label FROM s JOIN f USING (SK_ID_CURR)),
k AS (SELECT fold, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives FROM g GROUP BY fold),
pr AS (SELECT a.fold, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS u
       FROM g a JOIN g b ON a.fold = b.fold AND a.label = 1 AND b.label = 0 GROUP BY a.fold),
folds AS (SELECT range::INTEGER AS fold FROM range(0, 8))
SELECT folds.fold, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives,
  CASE WHEN positives > 0 AND negatives > 0 THEN coalesce(u, 0) / (positives * negatives) END AS auc
FROM folds LEFT JOIN k USING (fold) LEFT JOIN pr USING (fold)
"""
