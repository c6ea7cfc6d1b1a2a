"""Classification metrics, thresholds and exact ROC AUC over prediction tables.

Every operator takes optional grouping columns (model, fold, split) so one job
evaluates many models over one large prediction table. Class 1 is the bad
client (a default); a prediction is 1 when score >= threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Business cost weights: a missed defaulter costs ten times a wrongly refused client.
FP_WEIGHT = 1.0
FN_WEIGHT = 10.0


def confusion_counts(df: DataFrame, label: str, predicted: Column, group_cols: Sequence[str] = ()) -> DataFrame:
    """tn, fp, fn, tp per group in one aggregation."""
    y = F.col(label)
    return df.groupBy(*group_cols).agg(
        F.count_if((y == 0) & ~predicted).alias("tn"),
        F.count_if((y == 0) & predicted).alias("fp"),
        F.count_if((y == 1) & ~predicted).alias("fn"),
        F.count_if((y == 1) & predicted).alias("tp"),
    )


def _safe(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def metric_columns(beta: float = 2.0, fp_weight: float = FP_WEIGHT, fn_weight: float = FN_WEIGHT) -> dict[str, Column]:
    """Metric expressions over columns tn, fp, fn, tp; a zero denominator gives 0."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    b2 = beta * beta
    recall = _safe(tp, tp + fn)
    specificity = _safe(tn, tn + fp)
    return {
        "accuracy": _safe(tp + tn, n),
        "precision": _safe(tp, tp + fp),
        "recall": recall,
        "specificity": specificity,
        "f1": _safe(2 * tp, 2 * tp + fp + fn),
        "fbeta": _safe((1 + b2) * tp, (1 + b2) * tp + b2 * fn + fp),
        "custom_cost": _safe(fp * F.lit(fp_weight) + fn * F.lit(fn_weight), n),
        "roc_auc": (recall + specificity) / 2,
    }


def business_cost(counts: DataFrame, fp_weight: float = FP_WEIGHT, fn_weight: float = FN_WEIGHT) -> DataFrame:
    """(fp * fp_weight + fn * fn_weight) / n from confusion counts."""
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return counts.select(
        *[c for c in counts.columns if c not in ("tn", "fp", "fn", "tp")], "fp", "fn", n.alias("n"),
        _safe(F.col("fp") * F.lit(fp_weight) + F.col("fn") * F.lit(fn_weight), n).alias("custom_cost"),
    )


def hard_label_areas(counts: DataFrame) -> DataFrame:
    """ROC and precision-recall areas of 0/1 predictions, as the model reports define them.

    roc_auc_hard = (recall + specificity) / 2; aucpr_hard = (1-R)(q+P)/2 + R(P+1)/2
    with P precision, R recall, q prevalence, or (q+1)/2 when nothing is
    predicted positive. Both are NULL when a class is absent.
    """
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    both = ((tp + fn) > 0) & ((tn + fp) > 0)
    r = _safe(tp, tp + fn)
    p = _safe(tp, tp + fp)
    q = _safe(tp + fn, n)
    roc = (r + _safe(tn, tn + fp)) / 2
    pr = F.when((tp + fp) == 0, (q + 1) / 2).otherwise((1 - r) * (q + p) / 2 + r * (p + 1) / 2)
    keep = [c for c in counts.columns if c not in ("tn", "fp", "fn", "tp")]
    return counts.select(*keep, F.when(both, roc).alias("roc_auc_hard"), F.when(both, pr).alias("aucpr_hard"))


def threshold_grid(spark, lo: int = 10, hi: int = 99, scale: int = 100) -> DataFrame:
    """Grid points k / scale for k = lo..hi, built from integers so 0.29 is exactly 29 / 100."""
    return spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("k"))


def threshold_sweep(
    df: DataFrame,
    score: str,
    label: str,
    group_cols: Sequence[str] = (),
    lo: int = 10,
    hi: int = 99,
    scale: int = 100,
    beta: float = 2.0,
    fp_weight: float = FP_WEIGHT,
    fn_weight: float = FN_WEIGHT,
) -> DataFrame:
    """Confusion counts and metrics for score >= k / scale at every grid point, in one scan.

    Each row goes to the bucket of the highest grid point it reaches (the score is
    compared as it is, never rounded, so the counts equal the decisions of a model
    with that threshold; clipped to the grid), buckets are counted once,
    and the counts at each threshold are suffix sums over the grid. The scan is
    independent of the number of thresholds. Rows without a score (NULL or NaN) get no
    decision and are left out.
    """
    spark = df.sparkSession
    value = F.col(score).cast("double")
    df = df.where(value.isNotNull() & ~F.isnan(value))
    near = F.floor(F.greatest(F.least(value, F.lit(hi / scale)), F.lit((lo - 1) / scale)) * F.lit(scale))
    at = lambda k: k.cast("double") / F.lit(float(scale))
    reach = F.when(value >= at(near + 1), near + 1).when(value < at(near), near - 1).otherwise(near)
    reach = F.greatest(F.least(reach, F.lit(hi)), F.lit(lo - 1)).cast("int")
    g = list(group_cols)
    counts = df.groupBy(*g, reach.alias("k")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    totals = counts.groupBy(*g).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    grid = threshold_grid(spark, lo, hi, scale)
    frame = grid.crossJoin(F.broadcast(totals)) if g else grid.crossJoin(totals)
    frame = frame.join(counts.filter(F.col("k") >= lo), [*g, "k"], "left")
    w = Window.partitionBy(*g).orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    frame = frame.withColumn("tp", F.coalesce(F.sum("pos").over(w), F.lit(0))).withColumn(
        "fp", F.coalesce(F.sum("neg").over(w), F.lit(0))
    )
    frame = frame.withColumn("fn", F.col("P") - F.col("tp")).withColumn("tn", F.col("N") - F.col("fp"))
    m = metric_columns(beta, fp_weight, fn_weight)
    out = frame.select(
        *g,
        (F.col("k") / F.lit(float(scale))).alias("threshold"),
        *[F.col(c).cast("bigint").alias(c) for c in ("tn", "fp", "fn", "tp")],
    )
    out = out.select("*", *[m[c].alias(c) for c in ("accuracy", "precision", "recall", "specificity", "f1", "roc_auc", "fbeta", "custom_cost")])
    return out


def best_threshold(sweep: DataFrame, group_cols: Sequence[str] = (), metric: str = "custom_cost",
                   lower_is_better: bool = True, band: int = 2) -> DataFrame:
    """The best grid point (lowest threshold on ties) and up to ``band`` neighbours on each side."""
    g = list(group_cols)
    order = F.col(metric).asc() if lower_is_better else F.col(metric).desc()
    by_best = Window.partitionBy(*g).orderBy(order, F.col("threshold").asc())
    by_grid = Window.partitionBy(*g).orderBy("threshold")
    s = sweep.withColumn("_rank", F.row_number().over(by_best)).withColumn("_idx", F.row_number().over(by_grid))
    best = s.filter(F.col("_rank") == 1).select(*g, F.col("_idx").alias("_best"))
    s = s.join(best, g) if g else s.crossJoin(best)
    s = s.withColumn("offset", (F.col("_idx") - F.col("_best")).cast("int"))
    s = s.filter(F.abs(F.col("offset")) <= band)
    return s.select(*g, "offset", "threshold", metric, (F.col("offset") == 0).alias("is_best"))


def exact_auc(df: DataFrame, score: str, label: str, group_cols: Sequence[str] = (), buckets: int = 256) -> DataFrame:
    """Exact ROC AUC per group: P(score of a positive > score of a negative), ties counting one half.

    AUC = sum over distinct scores of pos(s) * (neg below s + neg(s) / 2) / (P * N).
    The running count of negatives below each score is a prefix sum over the
    sorted distinct scores. It is computed without a global sort: scores are
    cut into ``buckets`` ranges by approximate quantiles (equal scores always
    share a bucket), each bucket's offset is the negatives in earlier buckets
    (a small table), and the running sum runs inside each bucket only. No
    binning of scores, so the result is exact. NULL when a class is absent.
    """
    g = list(group_cols)
    scored = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
    per_score = scored.groupBy(*g, F.col(score).cast("double").alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    probs = [i / buckets for i in range(1, buckets)]
    cuts = per_score.groupBy(*g).agg(F.percentile_approx("s", probs, 10_000).alias("_cuts"))
    b = per_score.join(F.broadcast(cuts), g) if g else per_score.crossJoin(F.broadcast(cuts))
    b = b.withColumn("_b", F.size(F.filter(F.col("_cuts"), lambda c: c < F.col("s")))).drop("_cuts")
    bucket_neg = b.groupBy(*g, "_b").agg(F.sum("neg").alias("_bn"))
    earlier = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_neg.withColumn("_off", F.coalesce(F.sum("_bn").over(earlier), F.lit(0))).drop("_bn")
    b = b.join(F.broadcast(offsets), [*g, "_b"])
    inside = Window.partitionBy(*g, "_b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_below", F.col("_off") + F.coalesce(F.sum("neg").over(inside), F.lit(0)))
    contrib = F.col("pos") * (F.col("_below") + F.col("neg") / 2.0)
    out = b.groupBy(*g).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(contrib).alias("_u"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_u") / (F.col("positives") * F.col("negatives")))
    return out.select(*g, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"), auc.alias("auc"))


def decimal_threshold(t: float) -> Column:
    """A threshold as an exact decimal literal, for exact comparison with decimal scores."""
    return F.lit(Decimal(str(t))).cast("decimal(20,6)")


# Share given to an empty bin so that the stability index stays finite.
EMPTY_BIN_SHARE = 1e-4


def population_stability_index(long_df: DataFrame, group: str, population: str, value: str, bins: int = 10) -> DataFrame:
    """PSI per group between population 'expected' and population 'actual'.

    Bin edges are the expected population's approximate quantiles (one pass,
    ``bins - 1`` edges per group, broadcast); NULL values form their own bin.
    PSI = sum over bins of (a - e) * ln(a / e) with e and a the two
    populations' shares, an empty bin counting as EMPTY_BIN_SHARE.
    """
    probs = [i / bins for i in range(1, bins)]
    expected = long_df.filter(F.col(population) == "expected")
    edges = expected.groupBy(group).agg(F.percentile_approx(value, probs, 10_000).alias("_edges"))
    binned = long_df.join(F.broadcast(edges), group, "left")
    no_edges = F.array().cast("array<double>")
    bucket = F.when(F.col(value).isNull(), F.lit(-1)).otherwise(
        F.size(F.filter(F.coalesce(F.col("_edges"), no_edges), lambda e: e < F.col(value)))
    )
    counts = binned.groupBy(group, bucket.alias("_bin")).agg(
        F.count_if(F.col(population) == "expected").alias("_e"), F.count_if(F.col(population) == "actual").alias("_a")
    )
    totals = counts.groupBy(group).agg(F.sum("_e").alias("expected_rows"), F.sum("_a").alias("actual_rows"))
    shares = counts.join(totals, group).select(
        group, "expected_rows", "actual_rows",
        F.greatest(F.col("_e") / F.col("expected_rows"), F.lit(EMPTY_BIN_SHARE)).alias("_es"),
        F.greatest(F.col("_a") / F.col("actual_rows"), F.lit(EMPTY_BIN_SHARE)).alias("_as"),
    )
    term = (F.col("_as") - F.col("_es")) * F.log(F.col("_as") / F.col("_es"))
    return shares.groupBy(group).agg(
        F.sum(term).alias("psi"), F.first("expected_rows").alias("expected_rows"), F.first("actual_rows").alias("actual_rows")
    )
