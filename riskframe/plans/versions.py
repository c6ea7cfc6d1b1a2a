"""Model versions side by side: real default probabilities behind their scores, and decisions that change with the version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import metrics
from riskframe.operators.calibration import apply_isotonic, fit_isotonic
from riskframe.plans.monitoring import first_scores
from riskframe.sources import tables as tb

KEY = tb.ENTITY_KEY
LABEL = tb.LABEL


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores that model versions gave their training applicants, with the applicants' labels."""
    labels = tb.read_raw(spark, data_dir, tb.APPLICATION_TRAIN).select(KEY, LABEL)
    return tb.read_table(spark, data_dir, tb.TRAINING_SCORES).where("score IS NOT NULL").join(labels, KEY)


def calibrated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default probability behind the score of every request, learned per model version from its training applicants.

    A score of 0.4 need not mean that four in ten default; the calibrated value does, as far
    as the version's training applicants tell. The first score logged for a request counts.
    """
    steps = fit_isotonic(labelled_scores(spark, data_dir), "model_version", "score", LABEL)
    logged = first_scores(tb.read_raw(spark, data_dir, tb.SCORED_REQUESTS))
    return apply_isotonic(logged, steps, "model_version", "score", "request_id", "default_probability")


# The least-squares non-decreasing fit, stated directly: the highest over all starts of the lowest mean up to any end.
CALIBRATED_REQUESTS_SQL = """
WITH t AS (SELECT model_version AS v, score AS s, sum(TARGET) AS y, count(*) AS n FROM training_scores JOIN application_train USING (SK_ID_CURR)
           WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY ALL),
c AS (SELECT *, sum(y) OVER (PARTITION BY v ORDER BY s) AS ys, sum(n) OVER (PARTITION BY v ORDER BY s) AS ns FROM t),
p AS (SELECT a.v, a.s AS lo, b.s AS hi, (b.ys - a.ys + a.y) / (b.ns - a.ns + a.n) AS mean FROM c a JOIN c b ON a.v = b.v AND a.s <= b.s),
w AS (SELECT v, hi, min(mean) OVER (PARTITION BY v, lo ORDER BY hi DESC) AS mean FROM p),
f AS (SELECT v, hi AS s, max(mean) AS value FROM w GROUP BY v, hi),
l AS (SELECT v, min(value) AS lowest FROM f GROUP BY v),
r AS (SELECT model_version AS v, request_id, arg_min(score, {'a': scored_at, 's': score}) AS score FROM scored_requests
      WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY model_version, request_id)
SELECT r.v AS model_version, request_id, score, coalesce(value, lowest) AS default_probability
FROM r ASOF LEFT JOIN f ON r.v = f.v AND r.score >= f.s LEFT JOIN l ON l.v = r.v
"""


def model_swap_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each two model versions: how many applicants they decide alike or differently, and how often those defaulted.

    Each version decides at its own cheapest threshold. Applicants with the same decisions by
    the same versions are counted together first, so pairs of versions are formed per set of
    decisions and not per applicant.
    """
    lowest = labelled_scores(spark, data_dir).groupBy("model_version", KEY).agg(F.min("score").alias("score"), F.max(LABEL).alias(LABEL))
    sweep = metrics.threshold_sweep(lowest, "score", LABEL, ["model_version"])
    thresholds = sweep.groupBy("model_version").agg(F.min_by("threshold", F.struct("custom_cost", "threshold")).alias("threshold"))
    decided = lowest.join(F.broadcast(thresholds), "model_version")
    decision = F.struct("model_version", "threshold", (F.col("score") >= F.col("threshold")).alias("rejected"))
    applicants = decided.groupBy(KEY).agg(F.sort_array(F.collect_list(decision)).alias("decisions"), F.max(LABEL).alias(LABEL))
    alike = applicants.groupBy("decisions").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("bad"))
    pairs = alike.select("n", "bad", "decisions", F.posexplode("decisions").alias("place", "a")).select(
        "n", "bad", "a", F.explode(F.expr("slice(decisions, place + 2, size(decisions))")).alias("b"))
    names = {False: "Accepted", True: "Rejected"}
    cells = [(a, b) for a in names for b in names]
    total = lambda column, a, b: F.sum(F.when((F.col("a.rejected") == a) & (F.col("b.rejected") == b), F.col(column)).otherwise(0))
    counts = pairs.groupBy(
        F.col("a.model_version").alias("version_a"), F.col("b.model_version").alias("version_b"),
        F.col("a.threshold").alias("threshold_a"), F.col("b.threshold").alias("threshold_b"),
    ).agg(F.array(*[F.struct(F.lit(names[a]).alias("decision_a"), F.lit(names[b]).alias("decision_b"), total("n", a, b).alias("applicants"),
                             total("bad", a, b).alias("defaults")) for a, b in cells]).alias("cells"))
    return counts.select("version_a", "version_b", "threshold_a", "threshold_b", F.inline("cells")).select(
        "version_a", "version_b", "decision_a", "decision_b", "threshold_a", "threshold_b", "applicants", "defaults",
        F.when(F.col("applicants") > 0, F.col("defaults") / F.col("applicants")).alias("default_rate"))


MODEL_SWAP_SETS_SQL = """
WITH s AS (SELECT model_version AS v, SK_ID_CURR AS id, min(score) AS score, any_value(TARGET) AS y FROM training_scores JOIN application_train USING (SK_ID_CURR)
           WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY ALL),
c AS (SELECT v, k / 100 AS t, sum(CASE WHEN score < k / 100 AND y = 1 THEN 10 WHEN score >= k / 100 AND y = 0 THEN 1 ELSE 0 END) AS cost
      FROM s, range(10, 100) AS g(k) GROUP BY v, k),
b AS (SELECT v, arg_min(t, {'c': cost, 't': t}) AS t FROM c GROUP BY v),
d AS (SELECT s.*, t, CASE WHEN score >= t THEN 'Rejected' ELSE 'Accepted' END AS decision FROM s JOIN b USING (v)),
p AS (SELECT a.v AS va, b.v AS vb, a.t AS ta, b.t AS tb, a.decision AS da, b.decision AS db, a.y FROM d a JOIN d b ON a.id = b.id AND a.v < b.v),
o(d) AS (VALUES ('Accepted'), ('Rejected'))
SELECT q.va AS version_a, q.vb AS version_b, x.d AS decision_a, z.d AS decision_b, q.ta AS threshold_a, q.tb AS threshold_b,
  count(p.y) AS applicants, count(*) FILTER (WHERE p.y = 1) AS defaults, count(*) FILTER (WHERE p.y = 1) / nullif(count(p.y), 0) AS default_rate
FROM (SELECT DISTINCT va, vb, ta, tb FROM p) q CROSS JOIN o x CROSS JOIN o z
LEFT JOIN p ON p.va = q.va AND p.vb = q.vb AND p.da = x.d AND p.db = z.d GROUP BY ALL
"""
