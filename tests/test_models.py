"""Model jobs: saved models reload, explanations add up, out-of-fold scores cover every applicant once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskframe.operators import metrics, training
from riskframe.plans import modelling, preparation


@pytest.fixture(scope="module")
def served_model(spark, sf_dir):
    model, rows = modelling.fitted_scoring_model(spark, sf_dir)
    yield model, rows
    rows.unpersist()


def test_threshold_is_a_grid_point_and_survives_reload(spark, served_model, tmp_path):
    model, rows = served_model
    assert 0.1 <= model.threshold <= 0.99 and round(model.threshold * 100) == pytest.approx(model.threshold * 100)
    path = str(tmp_path / "model")
    model.save(path)
    again = training.ScoringModel.load(spark, path)
    assert again.threshold == model.threshold and again.features == model.features
    a = model.transform(rows).select("SK_ID_CURR", "prob_1").orderBy("SK_ID_CURR").collect()
    b = again.transform(rows).select("SK_ID_CURR", "prob_1").orderBy("SK_ID_CURR").collect()
    assert [r["prob_1"] for r in a] == pytest.approx([r["prob_1"] for r in b], abs=1e-12)


def test_explanations_add_up_to_the_model_output(spark, sf_dir, served_model):
    model, rows = served_model
    out = modelling.explain_frame(model, modelling.unlabelled_rows(spark, sf_dir), rows).collect()
    assert out
    for r in out:
        assert len(r["shap_values"]) == 50
        assert r["base_value"] + sum(r["shap_values"]) == pytest.approx(r["log_odds"], abs=1e-8)
        assert r["prediction"] == ("Rejected" if r["prob_1"] >= model.threshold else "Accepted")


def test_planted_signal_is_learned(spark, served_model):
    model, rows = served_model
    auc = metrics.exact_auc(model.transform(rows), "prob_1", "label").first()["auc"]
    assert auc > 0.7


def test_synthetic_rows_help_the_served_model(spark, served_model):
    _, rows = served_model
    model = training.fit_scoring_model(rows, "SK_ID_CURR", modelling.SERVED_FEATURES, sampling_method="smote", sampling_strategy=0.5)
    scored = model.transform(rows)
    assert metrics.exact_auc(scored, "prob_1", "label").first()["auc"] > 0.7
    # With half as many defaulters as others in training, scores are centred far above the real default rate.
    mean, rate = scored.agg(F.avg("prob_1"), F.avg("label")).first()
    assert mean > 1.5 * rate


def test_out_of_fold_scores_cover_each_applicant_once(spark, sf_dir):
    scored = modelling.oof_boosting(spark, sf_dir)
    folds = preparation.assign_folds(spark, sf_dir).select("SK_ID_CURR", F.col("fold").alias("expected"))
    joined = scored.join(folds, "SK_ID_CURR", "full")
    assert joined.filter(F.col("fold").isNull() | F.col("expected").isNull()).count() == 0
    assert joined.filter(F.col("fold") != F.col("expected")).count() == 0
    assert scored.count() == scored.select("SK_ID_CURR").distinct().count()
    bad = scored.filter(F.col("score").isNull() | (F.col("score") < 0) | (F.col("score") > 1)).count()
    assert bad == 0


@pytest.mark.parametrize("classifier", ["boosted_trees", "random_forest"])
def test_tree_model_explanations_add_up(spark, sf_dir, classifier):
    out = modelling.explain_scores(spark, sf_dir, classifier).collect()
    assert out
    for r in out:
        assert len(r["shap_values"]) == 50
        assert r["base_value"] + sum(r["shap_values"]) == pytest.approx(r["model_output"], abs=1e-8)


def test_feature_matrix_missing_matches_the_matrix(spark, sf_dir):
    from riskframe.plans import features

    matrix = features.feature_matrix_frame(spark, sf_dir).toPandas()
    out = {r["column_name"]: r for r in features.feature_matrix_missing(spark, sf_dir).collect()}
    assert set(out) == set(matrix.columns)
    for c in matrix.columns:
        assert out[c]["missing"] == int(matrix[c].isna().sum()), c
        assert out[c]["missing_pct"] == pytest.approx(100.0 * matrix[c].isna().sum() / len(matrix))


def test_tuned_model_can_be_loaded_and_saved_again(spark, sf_dir, tmp_path):
    results = modelling.tune(spark, sf_dir, cv_folds=2, out_dir=str(tmp_path / "tuned")).collect()
    (best,) = [r for r in results if r["is_best"]]
    assert all(r["model_path"] is None for r in results if not r["is_best"])
    model = training.ScoringModel.load(spark, best["model_path"])
    assert model.classifier == "logistic_regression"
    model.threshold = 0.125
    model.save(best["model_path"])
    assert training.ScoringModel.load(spark, best["model_path"]).threshold == 0.125
    with pytest.raises(FileNotFoundError):
        training.ScoringModel.load(spark, str(tmp_path / "nothing"))
