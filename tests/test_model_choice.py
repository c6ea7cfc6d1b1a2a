"""Feature selection, the search over classifiers, and treatments of class imbalance."""

from __future__ import annotations

import math
import os
import statistics

import pytest
from pyspark.sql import functions as F

from riskframe.operators import metrics, training
from riskframe.plans import modelling, preparation
from riskframe.plans.features import SERVED_FEATURES


@pytest.fixture(scope="module")
def large_dir():
    """A folder whose held-out part has enough defaulters to measure a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_mean_importances_are_ranked(spark):
    rows = [("a", 0.5, 1), ("a", 0.1, 2), ("b", 0.3, 1), ("b", 0.3, 2), ("c", 0.2, 1), ("c", 0.6, 2)]
    found = modelling.average_importances(spark.createDataFrame(rows, "feature string, importance double, fold int"), 1, 2).orderBy("rank").collect()
    assert [(r["feature"], round(r["importance"], 9), r["displayed"], r["selected"]) for r in found] == [
        ("c", 0.4, True, True), ("a", 0.3, False, True), ("b", 0.3, False, False)]


def test_selected_features_are_telling_and_not_alike(spark, sf_dir, tmp_path):
    found = {r["feature"]: r for r in modelling.select_features(spark, sf_dir, str(tmp_path)).collect()}
    matrix = spark.read.parquet(str(tmp_path / "feature_matrix")).where("TARGET IS NOT NULL").toPandas()
    assert len(found) == matrix.shape[1] - 2
    assert {f for f, r in found.items() if r["reason"] == "sparse"} == {c for c in matrix if matrix[c].isna().mean() >= 0.5}
    selected = [f for f, r in found.items() if r["selected"]]
    assert {"EXT_SOURCE_2", "EXT_SOURCE_3"} <= set(selected) and len(selected) + sum(r["reason"] == "correlated" for r in found.values()) == 100
    alike = matrix[selected].astype(float).corr().abs()
    assert max(alike.iloc[i, j] for i in range(len(selected)) for j in range(i) if not math.isnan(alike.iloc[i, j])) <= 0.7 + 1e-9
    assert sorted(r["rank"] for r in found.values() if r["selected"]) == list(range(1, len(selected) + 1))


def test_fold_medians_leave_the_held_out_rows_out(spark):
    rows = [(i, i % 2, i % 3 + 1, float(i) if i % 4 else None, None) for i in range(60)]
    table = training.fold_table(spark.createDataFrame(rows, "id long, label int, fold int, x double, empty double"), "id", ["x", "empty"])
    for fold, fills in table.fills.items():
        others = sorted(x for _, _, f, x, _ in rows if f != fold and x is not None)
        assert fills == [others[(len(others) - 1) // 2], 0.0]
    vectors = {r["id"]: r["features"].toArray().tolist() for r in table.fitted_on_others(2, ["empty", "x"], True).collect()}
    assert vectors[4] == [0.0, table.fills[2][0], 1.0, 1.0] and vectors[5] == [0.0, 5.0, 1.0, 0.0]


def test_fold_medians_are_exact_in_a_long_table(spark):
    rows = spark.range(60001).select(
        "id", F.lit(0).alias("label"), (F.col("id") % 3 + 1).cast("int").alias("fold"), (F.col("id") * 7919 % 60001).cast("double").alias("x"),
        F.when(F.col("id") % 2999 == 0, F.col("id").cast("double")).alias("rare"), F.greatest(F.col("id") - 40000, F.lit(0)).alias("mostly_zero"))
    features = ["x", "rare", "mostly_zero"]
    table, local = training.fold_table(rows, "id", features), rows.toPandas()
    for fold, fills in table.fills.items():
        assert fills == list(local[local["fold"] != fold][features].quantile(0.5, interpolation="lower"))


def test_large_folds_take_turns():
    assert [training.fits_at_once(rows, 500) for rows in (0, 5_000, 500_000, 50_000_000)] == [7, 7, 2, 1]


def test_search_reads_few_partitions_however_many_a_shuffle_makes(spark):
    rows = spark.range(900).select("id", (F.col("id") % 2).cast("int").alias("label"), F.col("id").cast("double").alias("x"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        dealt, prepared = training.prepared_folds(rows, "id", ["x"], 3, 42)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert dealt.rdd.getNumPartitions() <= 16 and sorted(prepared) == [0, 1, 2, 3]
    local = dealt.toPandas()
    for fold, (others, (_, fills, _)) in prepared.items():
        kept = local[local["fold"] != fold]
        assert others.count() == len(kept) and fills == {"x": kept["x"].quantile(0.5, interpolation="lower")}


def test_scales_of_all_folds_come_from_the_rows_outside_them(spark):
    rows = [(i, i % 2, i % 3 + 1, i * 1e6 if i % 4 else None, 0.1, None, 0.7 if i % 3 else None) for i in range(60)]
    data = spark.createDataFrame(rows, "id long, label int, fold int, x double, same double, empty double, some double")
    features = ["x", "same", "empty", "some"]
    fills = {fold: {"x": 5.0 * fold, "same": 0.0, "empty": 0.0, "some": 0.7} for fold in range(4)}
    for fold, found in training.held_out_scaling(data, features, fills).items():
        xs = [5.0 * fold if r[3] is None else r[3] for r in rows if r[2] != fold]
        assert found["x"] == pytest.approx((statistics.fmean(xs), statistics.pstdev(xs)))
        assert (found["same"], found["empty"], found["some"]) == ((0.1, 1.0), (0.0, 1.0), (0.7, 1.0))


def test_models_of_a_fold_score_its_rows_in_one_pass(spark, monkeypatch):
    rows = spark.range(600).select("id", (F.col("id") % 2).cast("int").alias("label"), (F.col("id") % 7 + F.col("id") % 2).cast("double").alias("x"))
    folded, prepared = training.prepared_folds(rows, "id", ["x"], 2, 42)
    plans = []
    monkeypatch.setattr(training, "written", lambda session, frame, job: plans.append(frame) or frame)
    candidates = [("logistic_regression", {"regParam": 0.0}), ("logistic_regression", {"regParam": 0.1}), ("random_forest", {"numTrees": 3})]
    scores = training.held_out_predictions(folded, prepared, "id", ["x"], candidates, 3, 42)
    assert plans[0]._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 2
    assert {tuple(r) for r in scores.groupBy("candidate").count().collect()} == {(0, 600), (1, 600), (2, 600)}
    others, prep = prepared[2]
    alone = training.fit_scoring_model(others, "id", ["x"], *candidates[1], prep=prep).transform(folded.where("fold = 2"))
    of_fold = scores.where("fold = 2 AND candidate = 1")
    assert sorted(r["prob_1"] for r in of_fold.collect()) == pytest.approx(sorted(r["prob_1"] for r in alone.collect()))


def test_evaluation_scores_every_row_once(spark, sf_dir, monkeypatch):
    scored, transform = [], training.ScoringModel.transform
    monkeypatch.setattr(training.ScoringModel, "transform", lambda model, rows: scored.append(rows.count()) or transform(model, rows))
    found = {r["metric"]: r["value"] for r in modelling.train_and_evaluate(spark, sf_dir).collect()}
    assert scored == [preparation.train_test_split(spark, sf_dir).count()]
    assert found["test_custom_cost"] is not None and 0.1 <= found["threshold_optimal"] <= 0.99


def test_tuned_model_decides_on_rows_it_never_saw(spark, large_dir, tmp_path):
    decided = modelling.tuned_model_decisions(spark, large_dir, str(tmp_path)).cache()
    split = preparation.train_test_split(spark, large_dir).where("split = 'test'").select("SK_ID_CURR", "TARGET")
    assert sorted(map(tuple, decided.select("SK_ID_CURR", "TARGET").collect())) == sorted(map(tuple, split.collect()))
    saved = training.ScoringModel.load(spark, str(tmp_path / "model"))
    assert saved.features == SERVED_FEATURES and round(saved.threshold * 100) / 100 == saved.threshold
    rows = decided.collect()
    for r in rows:
        assert r["threshold"] == saved.threshold and abs(r["class_0"] + r["class_1"] - 1) < 1e-9
        assert (r["predicted_class"], r["prediction"]) == ((1, "Rejected") if r["class_1"] >= saved.threshold else (0, "Accepted"))
    assert metrics.exact_auc(decided, "class_1", "TARGET").first()["auc"] >= 0.70


def test_search_takes_the_cheapest_candidate(spark):
    noisy = spark.range(600).select("id", (F.pmod(F.xxhash64("id"), F.lit(10)) == 0).cast("int").alias("label"))
    rows = noisy.withColumn("x", F.col("label") * 3 + F.pmod(F.hash("id"), F.lit(100)) / 25.0).withColumn("y", F.rand(1))
    ranked, model = training.search_classifiers(rows, "id", ["x", "y"], {"logistic_regression": {"regParam": [0.0, 1000.0]}, "random_forest": {"numTrees": [5]}}, cv_folds=2)
    assert len(ranked) == 3 and ranked[0]["cost"] == min(r["cost"] for r in ranked) < 0.5
    assert model.classifier == ranked[0]["classifier"] and ranked[-1]["params"] == {"regParam": 1000.0}


def test_treatments_fit_on_the_promised_rows(spark, large_dir):
    found = {(r["sampling_method"], r["sampling_strategy"]): r for r in modelling.sampling_comparison(spark, large_dir).collect()}
    split = preparation.train_test_split(spark, large_dir).groupBy("split", "TARGET").count().collect()
    sizes = {(r["split"], r["TARGET"]): r["count"] for r in split}
    other, rare = sizes["train", 0], sizes["train", 1]
    expected = {("none", "auto"): (other, rare), ("class_weight", "auto"): (other, rare), ("undersample", "auto"): (rare, rare),
                ("undersample", "0.5"): (2 * rare, rare), ("smote", "auto"): (other, other), ("smote", "0.5"): (other, other // 2)}
    assert {k: (r["fit_negatives"], r["fit_positives"]) for k, r in found.items()} == expected
    for r in found.values():
        assert r["test_rows"] == sizes["test", 0] + sizes["test", 1] and r["test_auc"] >= 0.65
    assert found["none", "auto"]["test_cost"] > found["undersample", "auto"]["test_cost"]
    with pytest.raises(ValueError, match="unknown sampling methods"):
        modelling.sampling_comparison(spark, large_dir, treatments=[("oversample", "auto")])
