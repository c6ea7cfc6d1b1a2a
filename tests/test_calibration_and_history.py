"""Isotonic calibration and the best values of other loans, against brute force on small rows made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from riskframe.operators.calibration import apply_isotonic, fit_isotonic
from riskframe.plans.past_loans import best_of_other_loans


def _isotonic(rows):
    """The fitted value at each score: the highest over all starts of the lowest mean up to any end."""
    scores = sorted({s for s, _ in rows})
    mean = lambda lo, hi: (lambda ys: sum(ys) / len(ys))([y for s, y in rows if lo <= s <= hi])
    return {s: max(min(mean(lo, hi) for hi in scores if hi >= s) for lo in scores if lo <= s) for s in scores}


def test_calibration_equals_brute_force_and_covers_scores_outside_the_training_range(spark):
    rng = random.Random(5)
    training = {g: [(round(rng.random(), 2), int(rng.random() < 0.4)) for _ in range(60)] for g in ("a", "b")}
    rows = [(g, s, y) for g, pairs in training.items() for s, y in pairs]
    odd = [("a", None, 1), ("a", float("nan"), 1), ("b", 0.5, None), ("only missing", None, 1)]
    steps = fit_isotonic(spark.createDataFrame(rows + odd, "g string, score double, y int").repartition(5), "g", "score", "y")
    asked = [(i, g, i / 50 - 0.5) for g in ("a", "b", "only missing", "unknown") for i in range(100)]
    # The column names of the operator itself may also be those of the rows.
    df = spark.createDataFrame(asked, "part int, g string, at double")
    got = {(r["g"], r["part"]): r["p"] for r in apply_isotonic(df, steps, "g", "at", "part", "p").collect()}
    assert len(got) == len(asked)
    fitted = {g: _isotonic(pairs) for g, pairs in training.items()}
    for i, g, score in asked:
        if g not in fitted:
            assert got[g, i] is None
            continue
        at = max((s for s in fitted[g] if s <= score), default=min(fitted[g]))
        assert abs(got[g, i] - fitted[g][at]) < 1e-12, (g, score)


def test_calibrated_values_average_to_the_default_rate(spark):
    rng = random.Random(8)
    rows = [(i, "v", rng.random(), int(rng.random() < 0.1)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, g string, score double, y int")
    values = apply_isotonic(df, fit_isotonic(df, "g", "score", "y"), "g", "score", "id", "p")
    rate, mean = values.agg(F.avg("y"), F.avg("p")).first()
    assert abs(rate - mean) < 1e-9


def test_no_steps_give_no_values(spark):
    df = spark.createDataFrame([(1, "v", 0.5)], "id int, g string, score double")
    empty = fit_isotonic(df.withColumn("y", F.lit(None).cast("int")), "g", "score", "y")
    assert [r["p"] for r in apply_isotonic(df, empty, "g", "score", "id", "p").collect()] == [None]


def test_best_of_other_loans_equals_brute_force(spark):
    rng = random.Random(3)
    # Few values and loans, so that ties and changes of the best loan are frequent.
    events = [(rng.randrange(6), rng.randrange(4), float(rng.randrange(12)), float(rng.randrange(5))) for _ in range(300)]
    days = [(c, float(d)) for c in range(7) for d in range(-1, 13)]
    df = spark.createDataFrame(events, "SK_ID_CURR int, SK_ID_PREV int, day double, value double")
    asked = spark.createDataFrame(days, "SK_ID_CURR int, day double")
    for later in (False, True):
        found = {(r["SK_ID_CURR"], r["day"]): r for r in best_of_other_loans(df, asked, "value", later).collect()}
        assert len(found) == len(days)
        for client, day in days:
            row = found[client, day]
            for loan in range(5):
                others = [v for c, other, d, v in events if c == client and other != loan and (d >= day if later else d < day)]
                own_is_best = row["best"] is not None and row["best"]["loan"] == loan
                struct = row["second"] if own_is_best else row["best"]
                assert (struct["value"] if struct else None) == max(others, default=None), (client, day, loan, later)
