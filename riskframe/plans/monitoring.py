"""Monitoring jobs: drift of the served features and of the model's scores, and delivery delays of scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import stack_columns
from riskframe.operators import metrics
from riskframe.operators.quantiles import exact_quantiles
from riskframe.operators.ranks import ranked_values
from riskframe.plans.features import SERVED_FEATURES, serving_frame
from riskframe.sources import tables as tb

KEY = tb.ENTITY_KEY

# Delay above which a request counts as late, in seconds (one hour).
LATE_AFTER_SECONDS = 3600


def population_stability(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Population stability index of each served feature, unlabelled applications against labelled ones.

    Bin edges are the labelled applications' deciles of the feature (fitted in
    one pass, ``bins - 1`` values per feature); missing values form their own
    bin. Values above 0.25 usually call for a new model.
    """
    served = serving_frame(spark, data_dir)
    labelled = tb.read_table(spark, data_dir, tb.APPLICATION_TRAIN).filter(F.col(tb.LABEL).isNotNull()).select(KEY)
    side = F.when(F.col("_l").isNotNull(), F.lit("expected")).otherwise(F.lit("actual"))
    marked = served.join(labelled.withColumn("_l", F.lit(1)), KEY, "left").withColumn("population", side)
    long = stack_columns(marked, ["population"], SERVED_FEATURES, "feature", "value", "double")
    return metrics.population_stability_index(long, "feature", "population", "value", bins)


def request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: requests, exact median, 90th and 99th percentile of the delivery delay, and the late share.

    The delay is received_at minus sent_at in seconds; quantiles interpolate
    linearly between order statistics.
    """
    req = tb.read_raw(spark, data_dir, tb.SCORING_REQUESTS)
    delay = F.expr("timestampdiff(MICROSECOND, sent_at, received_at)")
    d = req.select("channel", (delay / F.lit(1e6)).alias("delay_s"))
    q = exact_quantiles(d, "channel", "delay_s", [0.5, 0.9, 0.99])
    late = d.groupBy("channel").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg((F.col("delay_s") > F.lit(LATE_AFTER_SECONDS)).cast("double")).alias("late_share"),
    )
    out = late.join(q, "channel", "left")
    return out.select(
        "channel", "requests", F.col("q0").alias("p50_delay_s"), F.col("q1").alias("p90_delay_s"),
        F.col("q2").alias("p99_delay_s"), "late_share",
    )


REQUEST_LATENCY_SQL = f"""
SELECT channel, count(*) AS requests,
  quantile_cont(d, 0.5) AS p50_delay_s, quantile_cont(d, 0.9) AS p90_delay_s, quantile_cont(d, 0.99) AS p99_delay_s,
  avg(CASE WHEN d > {LATE_AFTER_SECONDS} THEN 1.0 ELSE 0.0 END) AS late_share
FROM (SELECT channel, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS d FROM scoring_requests)
GROUP BY channel
"""


DRIFT_BINS = 10


def first_scores(scored: DataFrame) -> DataFrame:
    """The score that counts for each request and model version: the first one logged, the lowest of several at that time."""
    known = scored.where(F.col("score").isNotNull() & ~F.isnan("score"))
    first = known.groupBy("model_version", "request_id").agg(F.min(F.struct("scored_at", "score")).alias("first"))
    return first.select("model_version", "request_id", "first.score")


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability index of each model version's scores: logged requests against the applicants it was trained on.

    The bins are the exact deciles of the training scores; values above 0.25 usually call
    for a new model. Equal scores always share a bin, so edges may coincide and bins stay
    empty. A version without training or request scores has no index.
    """
    training, logged = (tb.read_raw(spark, data_dir, t) for t in (tb.TRAINING_SCORES, tb.SCORED_REQUESTS))
    fitted = F.col("side") == "training"
    scores = training.select("model_version", "score", F.lit("training").alias("side")).unionByName(
        first_scores(logged).select("model_version", "score", F.lit("requests").alias("side")))
    ranked = ranked_values(scores.where(fitted), ["model_version"], "score")
    sizes = ranked.groupBy("model_version").agg(F.sum("n").alias("size"))
    reached = lambda k: (F.col("below") + F.col("n")) * DRIFT_BINS >= F.col("size") * k
    edges = ranked.join(sizes, "model_version").groupBy("model_version").agg(
        F.array(*[F.min(F.when(reached(k), F.col("score"))) for k in range(1, DRIFT_BINS)]).alias("edges"))
    versions = training.select("model_version").unionByName(logged.select("model_version")).distinct()
    binned = scores.where(F.col("score").isNotNull() & ~F.isnan("score")).join(edges, "model_version", "left")
    place = F.size(F.filter("edges", lambda edge: edge < F.col("score")))
    counts = binned.groupBy("model_version").agg(
        F.count_if(fitted).alias("training_rows"), F.count_if(~fitted).alias("request_rows"),
        *[F.count_if((place == i) & side).alias(f"{name}{i}") for i in range(DRIFT_BINS) for name, side in (("p", fitted), ("q", ~fitted))])
    share = lambda column, rows: F.when(F.col(column) == 0, F.lit(metrics.EMPTY_BIN_SHARE)).otherwise(F.col(column) / F.col(rows))
    terms = [(share(f"q{i}", "request_rows") - share(f"p{i}", "training_rows")) * F.log(share(f"q{i}", "request_rows") / share(f"p{i}", "training_rows"))
             for i in range(DRIFT_BINS)]
    both = (F.col("training_rows") > 0) & (F.col("request_rows") > 0)
    return versions.join(counts, "model_version", "left").select(
        "model_version", F.coalesce("training_rows", F.lit(0)).alias("training_rows"), F.coalesce("request_rows", F.lit(0)).alias("request_rows"),
        F.when(both, sum(terms[1:], terms[0])).alias("score_drift"))


SCORE_DRIFT_SQL = """
WITH t AS (SELECT model_version AS v, score AS s FROM training_scores WHERE score IS NOT NULL AND NOT isnan(score)),
r AS (SELECT model_version AS v, arg_min(score, {'a': scored_at, 's': score}) AS s FROM scored_requests
      WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY model_version, request_id),
o AS (SELECT v, s, count(*) OVER (PARTITION BY v ORDER BY s RANGE UNBOUNDED PRECEDING) AS upto, count(*) OVER (PARTITION BY v) AS n FROM t),
e AS (SELECT v, k, min(s) AS edge FROM o, range(1, 10) AS g(k) WHERE 10 * upto >= k * n GROUP BY v, k),
b AS (SELECT v, 'p' AS side, s, (SELECT count(*) FROM e WHERE e.v = t.v AND edge < s) AS bin FROM t
      UNION ALL SELECT v, 'q', s, (SELECT count(*) FROM e WHERE e.v = r.v AND edge < s) FROM r),
n AS (SELECT v, count(*) FILTER (WHERE side = 'p') AS training_rows, count(*) FILTER (WHERE side = 'q') AS request_rows FROM b GROUP BY v),
c AS (SELECT n.v, k, count(*) FILTER (WHERE side = 'p') / any_value(training_rows) AS p, count(*) FILTER (WHERE side = 'q') / any_value(request_rows) AS q
      FROM n CROSS JOIN range(0, 10) AS g(k) LEFT JOIN b ON b.v = n.v AND bin = k WHERE training_rows > 0 AND request_rows > 0 GROUP BY n.v, k),
f AS (SELECT v, CASE WHEN p = 0 THEN 0.0001 ELSE p END AS p, CASE WHEN q = 0 THEN 0.0001 ELSE q END AS q FROM c),
i AS (SELECT v, sum((q - p) * ln(q / p)) AS score_drift FROM f GROUP BY v)
SELECT m.v AS model_version, coalesce(training_rows, 0) AS training_rows, coalesce(request_rows, 0) AS request_rows, score_drift
FROM (SELECT model_version AS v FROM training_scores UNION SELECT model_version FROM scored_requests) m LEFT JOIN n USING (v) LEFT JOIN i USING (v)
"""
