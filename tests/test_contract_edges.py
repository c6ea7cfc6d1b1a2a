"""Edge cases of single jobs and operators, on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F
from riskframe.operators import metrics, profiling
from riskframe.plans import features, modelling, recipes
from riskframe.plans.features import SERVED_FEATURES
from riskframe.session import job_dir, shared_dir


def test_sweep_counts_equal_the_decisions_at_each_threshold(spark):
    scores = [0.2899999, 0.29, 0.2900001, 0.57, 0.5699999999, 0.99, 0.1, 0.0999999, 1.0, 0.0, None]
    df = spark.createDataFrame([(s, i % 2) for i, s in enumerate(scores)], "score double, label int")
    for r in metrics.threshold_sweep(df.unionByName(spark.createDataFrame([(float("nan"), 1)], df.schema)), "score", "label").collect():
        reached = [i % 2 for i, s in enumerate(scores) if s is not None and s >= r["threshold"]]
        assert (r["tp"], r["fp"]) == (sum(reached), len(reached) - sum(reached)), r


def test_histogram_of_one_value_fills_the_first_bin(spark):
    rows = profiling.equal_width_histogram(spark.createDataFrame([(3.0,)] * 4, "x double"), "x", 5).collect()
    assert [r["rows"] for r in rows] == [4, 0, 0, 0, 0]


def test_signed_zeros_are_one_value_and_nan_is_not_null(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (1.0,)], "x double")
    assert profiling.distinct_counts(df).first()["distinct_values"] == 2
    df = spark.createDataFrame([(float("nan"),), (float("nan"),), (None,)], "x double")
    assert profiling.duplicate_count(df, "t").first()["duplicate_rows"] == 1


def test_matrix_survives_a_constant_ratio_input(spark, sf_dir, monkeypatch):
    read = features.tb.read_applications
    for column in recipes.application_inputs() - {"DAYS_BIRTH", "DAYS_EMPLOYED"}:
        monkeypatch.setattr(features.tb, "read_applications", lambda s, d, c=column: read(s, d).withColumn(c, F.lit(2.0)))
        assert column in features.feature_matrix_frame(spark, sf_dir).columns


def test_work_folder_stays_the_same(spark):
    assert shared_dir(spark) == shared_dir(spark)
    assert job_dir(spark, "x", "y") == job_dir(spark, "x", "y")


def test_scoring_uses_the_saved_model(spark, sf_dir, monkeypatch):
    first = modelling.batch_scoring(spark, sf_dir).orderBy("SK_ID_CURR").collect()

    def fit_again(*args, **kwargs):
        raise AssertionError("a saved model must be loaded")

    monkeypatch.setattr(modelling, "fitted_scoring_model", fit_again)
    assert modelling.batch_scoring(spark, sf_dir).orderBy("SK_ID_CURR").collect() == first
    assert len(first[0]) == 6 and len(SERVED_FEATURES) == 50
