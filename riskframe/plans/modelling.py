"""Modelling jobs: out-of-fold boosting, feature selection, training, tuning, scoring and explanations."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import numeric_columns, text_columns
from riskframe.operators import correlation, encoding, explain, metrics, preparation, profiling, training
from riskframe.plans.features import SERVED_FEATURES, feature_matrix_frame, serving_frame
from riskframe.plans.tracking import final_metrics
from riskframe.session import job_dir, written
from riskframe.sources import tables as tb

KEY = tb.ENTITY_KEY
LABEL = tb.LABEL
FOLDS = 7

# Hyperparameter grids searched per classifier (small, as each candidate is a
# cross-validated set of distributed fits).
GRIDS = {
    "logistic_regression": {"regParam": [0.0, 0.01, 0.1]},
    "random_forest": {"numTrees": [30], "maxDepth": [4, 6]},
    "boosted_trees": {"maxIter": [15], "maxDepth": [3, 5]},
}


def encoded_applications(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Labelled applications with text columns coded (0/1 or indicators) and the feature list."""
    apps = tb.labelled_applications(spark, data_dir)
    codes, levels = encoding.fit_encoding(apps, text_columns(apps))
    enc = encoding.apply_encoding(apps, codes, levels)
    feats = [c for c in enc.columns if c not in (KEY, LABEL)]
    return enc, feats


# Lighter trees used only to rank many candidate features by importance.
RANKING_PARAMS = {"maxIter": 15, "maxDepth": 3, "stepSize": 0.2, "featureSubsetStrategy": "all"}


def folded_rows(data: DataFrame, feats: Sequence[str], folds: int = FOLDS) -> training.FoldTable:
    """The labelled rows of ``data`` dealt to folds, for any number of cross-validated fits."""
    labelled = data.withColumnRenamed(LABEL, "label")
    assigned = preparation.assign_folds(labelled.select(KEY, "label"), KEY, folds).select(KEY, "fold")
    return training.fold_table(labelled.join(assigned, KEY), KEY, feats)


def oof_boosting(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Out-of-fold default scores from boosted trees trained on the other six of seven folds.

    Writes per-fold feature importances and the AUC per fold and overall
    (fold 0) below ``out_dir``; returns (SK_ID_CURR, TARGET, fold, score).
    """
    data, feats = encoded_applications(spark, data_dir)
    scored, imps = training.out_of_fold_scores(folded_rows(data, feats))
    out_dir = out_dir or job_dir(spark, "oof_boosting")
    path = os.path.join(out_dir, "scores")
    scored.write.parquet(path)
    result = spark.read.parquet(path)
    spark.createDataFrame(imps, "feature string, importance double, fold int").write.parquet(
        os.path.join(out_dir, "importances")
    )
    both = result.withColumn("group", F.col("fold")).unionByName(result.withColumn("group", F.lit(0)))
    metrics.exact_auc(both, "score", "label", ["group"]).withColumnRenamed("group", "fold").write.parquet(
        os.path.join(out_dir, "auc")
    )
    return result.select(KEY, F.col("label").alias(LABEL), "fold", "score")


def average_importances(imps: DataFrame, display: int = 40, selection: int = 100) -> DataFrame:
    """Mean importance per feature across folds, ranked, with the display and selection cuts marked."""
    mean = imps.groupBy("feature").agg(F.avg("importance").alias("importance"))
    ranked = mean.withColumn("rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), "feature")).cast("int"))
    return ranked.select(
        "feature", "importance", "rank", (F.col("rank") <= display).alias("displayed"), (F.col("rank") <= selection).alias("selected")
    )


def top_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree importance averaged over seven folds; top 40 marked for display, top 100 for selection."""
    data, feats = encoded_applications(spark, data_dir)
    _, imps = training.out_of_fold_scores(folded_rows(data, feats))
    return average_importances(spark.createDataFrame(imps, "feature string, importance double, fold int"))


def served_training_rows(spark: SparkSession, data_dir: str, served: DataFrame | None = None) -> DataFrame:
    """The 50 served features of labelled applications, with the label as ``label``."""
    labels = tb.labelled_applications(spark, data_dir).select(KEY, F.col(LABEL).alias("label"))
    return (served if served is not None else serving_frame(spark, data_dir)).join(labels, KEY)


def unlabelled_rows(spark: SparkSession, data_dir: str, served: DataFrame | None = None) -> DataFrame:
    """The 50 served features of the unlabelled applications."""
    test_keys = tb.read_raw(spark, data_dir, tb.APPLICATION_TEST).select(KEY)
    return (served if served is not None else serving_frame(spark, data_dir)).join(test_keys, KEY, "left_semi")


def cost_optimal_threshold(model: training.ScoringModel, rows: DataFrame) -> float:
    """Lowest-cost threshold on the 0.10..0.99 grid for the model's scores on ``rows``."""
    return lowest_cost_threshold(written(rows.sparkSession, model.transform(rows).select("label", "prob_1"), "training_scores"))


def lowest_cost_threshold(scores: DataFrame) -> float:
    """Lowest-cost threshold on the 0.10..0.99 grid for scores ``prob_1`` of rows with a ``label``."""
    sweep = metrics.threshold_sweep(scores, "prob_1", "label")
    best = metrics.best_threshold(sweep).filter("is_best").first()
    return float(best["threshold"]) if best else 0.5


def fitted_scoring_model(spark: SparkSession, data_dir: str, classifier: str = "logistic_regression",
                         sampling_method: str = "none", served: DataFrame | None = None, sampling_strategy: float | dict = 1.0
                         ) -> tuple[training.ScoringModel, DataFrame]:
    """Fit the served model on all labelled rows and tune its threshold on their scores."""
    rows = served_training_rows(spark, data_dir, served).cache()
    model = training.fit_scoring_model(rows, KEY, SERVED_FEATURES, classifier, sampling_method=sampling_method,
                                       sampling_strategy=sampling_strategy)
    model.threshold = cost_optimal_threshold(model, rows)
    return model, rows


def saved_scoring_model(spark: SparkSession, data_dir: str, classifier: str = "logistic_regression", served: DataFrame | None = None,
                        model_path: str | None = None) -> tuple[training.ScoringModel, DataFrame]:
    """The saved model and threshold for the applications of ``data_dir``, with the labelled rows it explains scores against.

    ``model_path`` defaults to a fixed folder of the shared storage for each table folder and
    classifier. Only where no model is saved yet, one is fitted and saved there.
    """
    tag = hashlib.sha1(f"{data_dir.rstrip('/')} {classifier}".encode()).hexdigest()[:12]
    path = model_path or os.path.join(job_dir(spark, "scoring_model", tag), "model")
    try:
        model = training.ScoringModel.load(spark, path)
    except FileNotFoundError:
        model, rows = fitted_scoring_model(spark, data_dir, classifier, served=served)
        model.save(path)
        return training.ScoringModel.load(spark, path), rows
    return model, served_training_rows(spark, data_dir, served).cache()


def fit_scoring_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      classifier: str = "logistic_regression", sampling_method: str = "none",
                      sampling_strategy: float | dict = 1.0) -> DataFrame:
    """Fit impute, scale, optional resampling and a classifier as one saved model with features and threshold.

    Returns one summary row: where the model is saved, its classifier,
    threshold, feature count, training rows and training AUC.
    """
    model, rows = fitted_scoring_model(spark, data_dir, classifier, sampling_method, sampling_strategy=sampling_strategy)
    path = os.path.join(out_dir or job_dir(spark, "fit_scoring_model"), "model")
    model.save(path)
    reloaded = training.ScoringModel.load(spark, path)
    auc = metrics.exact_auc(reloaded.transform(rows), "prob_1", "label").first()
    n = rows.count()
    rows.unpersist()
    return spark.createDataFrame(
        [(path, classifier, sampling_method, float(reloaded.threshold), len(reloaded.features), n, auc["auc"])],
        "model_path string, classifier string, sampling_method string, threshold double, n_features int, "
        "train_rows bigint, train_auc double",
    )


def tune(spark: SparkSession, data_dir: str, classifier: str = "logistic_regression", search_type: str = "grid",
         scoring_metric: str = "custom_cost", cv_folds: int = 3, out_dir: str | None = None) -> DataFrame:
    """Cross-validated search of the classifier's grid on business cost.

    The best candidate is refitted on all rows and saved below ``out_dir``; its row names
    the folder in ``model_path``, from which scoring jobs can load it.
    """
    rows = written(spark, served_training_rows(spark, data_dir), "training_rows")
    results, best = training.cross_validated_search(
        rows, KEY, SERVED_FEATURES, classifier, GRIDS[classifier], search_type, scoring_metric, cv_folds=cv_folds
    )
    path = os.path.join(out_dir or job_dir(spark, "tune"), "model")
    best.save(path)
    return spark.createDataFrame(
        [(classifier, r["candidate"], r["params"], scoring_metric, r["mean_score"], r["is_best"], path if r["is_best"] else None) for r in results],
        "classifier string, candidate int, params string, scoring_metric string, mean_score double, is_best boolean, model_path string",
    )


REPORTED = ["accuracy", "precision", "recall", "specificity", "f1", "fbeta", "custom_cost"]


def evaluate_model(spark: SparkSession, rows: DataFrame, classifier: str, optim_threshold: bool = True,
                   scoring_metric: str = "custom_cost", beta: float = 2.0, sampling_method: str = "none",
                   cv_folds: int = 3, sampling_strategy: float | dict = 1.0) -> list[tuple[str, float]]:
    """Tune on the training split, optionally pick the cost-optimal threshold on training scores, report test metrics."""
    train = rows.filter(F.col("split") == "train").drop("split")
    _, model = training.cross_validated_search(
        train, KEY, SERVED_FEATURES, classifier, GRIDS[classifier], "grid", scoring_metric, beta,
        cv_folds=cv_folds, sampling_method=sampling_method, sampling_strategy=sampling_strategy,
    )
    # Written once, as the threshold and every metric read the scores.
    scores = written(spark, model.transform(rows).select("split", "label", "prob_1"), "model_scores")
    model.threshold = lowest_cost_threshold(scores.where("split = 'train'")) if optim_threshold else 0.5
    predicted = (F.col("prob_1") >= F.lit(model.threshold)) if optim_threshold else (F.col("prob_1") > F.lit(0.5))
    counts = metrics.confusion_counts(scores, "label", predicted, ["split"])
    m = metrics.metric_columns(beta)
    table = metrics.hard_label_areas(counts.select("*", *[m[c].alias(c) for c in REPORTED]))
    out: list[tuple[str, float]] = []
    for r in table.collect():
        if r["split"] == "train":
            out.append(("train_custom_cost", r["custom_cost"]))
        else:
            out += [(f"test_{c}", r[c]) for c in REPORTED]
            out += [("test_roc_auc", r["roc_auc_hard"]), ("test_aucpr", r["aucpr_hard"])]
    auc = metrics.exact_auc(scores.where("split = 'test'"), "prob_1", "label").first()
    out.append(("test_roc_auc_score", auc["auc"]))
    out.append(("threshold_optimal", model.threshold))
    return out


def _split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    # Written first, as the split would compute the features of all applications again for their keys.
    rows = written(spark, served_training_rows(spark, data_dir), "training_rows")
    split = preparation.split_train_test(rows.select(KEY), KEY).select(KEY, "split")
    return written(spark, rows.join(split, KEY), "split_rows")


def train_and_evaluate(spark: SparkSession, data_dir: str, classifier: str = "logistic_regression") -> DataFrame:
    """Tune one model, pick a cost-optimal threshold on training scores, report training cost and test metrics."""
    rows = _split_rows(spark, data_dir)
    res = evaluate_model(spark, rows, classifier)
    return spark.createDataFrame([(classifier, k, None if v is None else float(v)) for k, v in res],
                                 "model string, metric string, value double")


# Kinds of classifier that compete for deciding on applications, with the parameters to try.
COMPETING = {name: GRIDS[name] for name in ("logistic_regression", "random_forest")}


def tuned_model_decisions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decisions on the held-out applications by the best of several tuned classifiers.

    The search, the final fit and the choice of the cost-optimal threshold see the training
    rows only. The best model is saved with its features and threshold, and loaded again
    to decide, as a service would do.
    """
    rows = _split_rows(spark, data_dir)
    train = rows.where("split = 'train'").drop("split")
    _, best = training.search_classifiers(train, KEY, SERVED_FEATURES, COMPETING)
    best.threshold = cost_optimal_threshold(best, train)
    out_dir = out_dir or job_dir(spark, "tuned_model_decisions")
    best.save(os.path.join(out_dir, "model"))
    model = training.ScoringModel.load(spark, os.path.join(out_dir, "model"))
    decided = model.transform(rows.where("split = 'test'")).select(
        KEY, F.col("label").cast("int").alias(LABEL), F.col("prob_0").alias("class_0"), F.col("prob_1").alias("class_1"),
        F.lit(model.threshold).alias("threshold"), "predicted_class", F.col("prediction_label").alias("prediction"))
    return written(spark, decided, "tuned_model_decisions")


# Treatments of class imbalance to compare: sampling method and the wanted ratio of the rarer class to the other.
TREATMENTS = [("none", "auto"), ("class_weight", "auto"), ("undersample", "auto"), ("undersample", "0.5"), ("smote", "auto"), ("smote", "0.5")]


def sampling_comparison(spark: SparkSession, data_dir: str, classifier: str = "logistic_regression",
                        treatments: Sequence[tuple[str, str]] = tuple(TREATMENTS)) -> DataFrame:
    """The default model fitted under each treatment of class imbalance, compared on the held-out applications.

    Missing values are filled and features scaled once, with constants of the training rows;
    every treatment starts from that table. 'auto' is the ratio 1. The cost is that of the
    decisions at a probability of one half.
    """
    unknown = sorted({method for method, _ in treatments} - set(training.SAMPLING_METHODS))
    if unknown:
        raise ValueError(f"unknown sampling methods {unknown}; expected some of {training.SAMPLING_METHODS}")
    rows = _split_rows(spark, data_dir)
    prepare, _, _ = training.fit_preprocessing(rows.where("split = 'train'"), SERVED_FEATURES)
    prepared = written(spark, prepare.transform(rows).select(KEY, "label", "split", training.FEATURES_COL), "prepared_rows")
    train, test = (prepared.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    sizes = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    rarer = min((1, 0), key=lambda label: sizes.get(label, 0))

    def fitted(treatment: tuple[str, str]) -> DataFrame:
        method, strategy = treatment
        sample = training.resample(train, KEY, method, 1.0 if strategy == "auto" else float(strategy), minority=rarer)
        sample = written(spark, sample, "resampled_rows")
        model = training.make_classifier(classifier, weighted=method == "class_weight").fit(sample)
        used = sample.agg(F.count_if(F.col("label") == 0).alias("fit_negatives"), F.count_if(F.col("label") == 1).alias("fit_positives")).first()
        return model.transform(test).select(
            F.lit(method).alias("sampling_method"), F.lit(strategy).alias("sampling_strategy"),
            *[F.lit(n).cast("long").alias(c) for c, n in used.asDict().items()], "label", vector_to_array("probability")[1].alias("score"))

    with ThreadPoolExecutor(max_workers=len(treatments)) as pool:
        scored = written(spark, reduce(DataFrame.unionByName, pool.map(fitted, treatments)), "treatment_scores")
    group = ["sampling_method", "sampling_strategy", "fit_negatives", "fit_positives"]
    costs = metrics.business_cost(metrics.confusion_counts(scored, "label", F.col("score") >= 0.5, group))
    return costs.join(metrics.exact_auc(scored, "score", "label", group), group).select(
        *group, F.col("n").alias("test_rows"), F.col("auc").alias("test_auc"), F.col("custom_cost").alias("test_cost"))


def model_selection_experiment(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               models: Sequence[str] = ("logistic_regression", "random_forest", "boosted_trees"),
                               sampling_method: str = "none", scoring_metric: str = "custom_cost",
                               sampling_strategy: float | dict = 1.0) -> DataFrame:
    """Tune every model under one run configuration, evaluate on the held-out split and log metrics.

    The run is appended to tracking tables (experiment_runs, run_metrics)
    below ``out_dir`` in the same layout the comparison jobs read; the
    returned table is the long (parent_run_name, model, metric, value) log.
    """
    rows = _split_rows(spark, data_dir)
    parent_name = f"model_selection_{scoring_metric}_{sampling_method}"
    parent_id = uuid.uuid4().hex
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    # The parent run carries the configuration; children (one per model) carry none.
    config = ("model_selection", scoring_metric, "grid", sampling_method,
              "auto" if sampling_strategy == 1.0 else str(sampling_strategy), 2.0, metrics.FP_WEIGHT,
              metrics.FN_WEIGHT, True, False)
    runs = [(parent_id, None, "credit_scoring", parent_name, now, "FINISHED", *config)]

    def evaluated(name: str) -> list[tuple[str, float]]:
        return evaluate_model(spark, rows, name, sampling_method=sampling_method, scoring_metric=scoring_metric, cv_folds=2,
                              sampling_strategy=sampling_strategy)

    logged = []
    with ThreadPoolExecutor(max_workers=max(1, len(models))) as pool:
        for name, found in zip(models, pool.map(evaluated, models)):
            run_id = uuid.uuid4().hex
            runs.append((run_id, parent_id, "credit_scoring", name, now, "FINISHED", *([None] * len(config))))
            logged += [(run_id, metric, None if value is None else float(value), 0, now) for metric, value in found]
    out_dir = out_dir or job_dir(spark, "model_selection_experiment")
    runs_df = spark.createDataFrame(
        runs,
        "run_id string, parent_run_id string, experiment_name string, run_name string, start_time timestamp, status string, "
        "run_type string, scoring_metric string, search_type string, sampling_method string, sampling_strategy string, "
        "beta double, fp_weight double, fn_weight double, optim_threshold boolean, register boolean",
    )
    metrics_df = spark.createDataFrame(logged, "run_id string, metric string, value double, step bigint, logged_at timestamp")
    runs_df.write.mode("append").parquet(os.path.join(out_dir, "experiment_runs"))
    metrics_df.write.mode("append").parquet(os.path.join(out_dir, "run_metrics"))
    return final_metrics(runs_df, metrics_df).select("parent_run_name", "model", "metric", "value")


def batch_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every unlabelled application with the saved model: both class probabilities, predicted class and Accepted/Rejected."""
    served = serving_frame(spark, data_dir).cache()
    model, rows = saved_scoring_model(spark, data_dir, served=served)
    scored = model.transform(unlabelled_rows(spark, data_dir, served)).select(
        KEY, "prob_0", "prob_1", "predicted_class", F.col("prediction_label").alias("prediction"),
        F.lit(model.threshold).alias("threshold"),
    )
    path = os.path.join(out_dir or job_dir(spark, "batch_scoring"), "scores")
    scored.write.parquet(path)
    rows.unpersist()
    served.unpersist()
    return spark.read.parquet(path)


def linear_explanation_columns(model: training.ScoringModel, base_means: dict[str, float]):
    """base value and per-feature contributions w * (z - mean z) of a logistic model, in log-odds."""
    lr: LogisticRegressionModel = model.pipeline.stages[-1]
    weights = lr.coefficients.toArray().tolist()
    base = float(lr.intercept) + sum(w * base_means[f] for w, f in zip(weights, model.features))
    contribs = [F.lit(w) * (F.col(f"{f}__z") - F.lit(base_means[f])) for w, f in zip(weights, model.features)]
    return base, contribs


def explanation_projection(model: training.ScoringModel, training_rows: DataFrame):
    """A function (rows, keep) -> scores, decision and additive explanation of each row.

    Logistic models: exact Shapley values in log-odds, weight times the scaled
    input's distance from its training mean (a projection). Boosted trees
    (log-odds) and forests (probability): path-dependent TreeSHAP over the
    model's trees, broadcast to the tasks. In both cases base_value plus the
    sum of shap_values equals model_output for every row, and the projection
    runs on streaming frames too.
    """
    spark = training_rows.sparkSession
    z_cols = [F.col(f"{f}__z") for f in model.features]
    if model.classifier == "logistic_regression":
        z_train = model.pipeline.stages[0].transform(training_rows)
        means_row = z_train.agg(*[F.avg(f"{f}__z").alias(f) for f in model.features]).first()
        means = {f: float(means_row[f]) for f in model.features}
        base, contribs = linear_explanation_columns(model, means)

        def project(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
            scored = model.transform(rows)
            logit = vector_to_array(F.col("rawPrediction"))[1]
            return scored.select(
                *keep, "prob_0", "prob_1", "predicted_class", F.col("prediction_label").alias("prediction"),
                F.lit(base).alias("base_value"), F.array(*contribs).alias("shap_values"),
                F.array(*z_cols).alias("input_data"), logit.alias("log_odds"), logit.alias("model_output"),
            )

        return project

    clf = model.pipeline.stages[-1]
    trees, kind = explain.read_trees(spark, clf, os.path.join(job_dir(spark, "explained_model"), "classifier"))
    weights = clf.treeWeights if kind == "boosted" else [1.0] * len(trees)
    scale = explain.ensemble_scale(kind, weights, len(trees))
    raw = vector_to_array(F.col("rawPrediction"))
    output = 2 * raw[1] if kind == "boosted" else F.col("prob_1")

    def project_trees(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        scored = model.transform(rows).select(
            *keep, "prob_0", "prob_1", "predicted_class", F.col("prediction_label").alias("prediction"),
            F.array(*z_cols).alias("input_data"), output.alias("model_output"),
        )
        return explain.explain_with_trees(scored, "input_data", trees, scale, len(model.features))

    return project_trees


def explain_frame(model: training.ScoringModel, rows: DataFrame, training_rows: DataFrame) -> DataFrame:
    """Scores with base value, one additive contribution per feature and the scaled inputs, per row."""
    return explanation_projection(model, training_rows)(rows, [KEY])


def explain_scores(spark: SparkSession, data_dir: str, classifier: str = "logistic_regression") -> DataFrame:
    """For each unlabelled application: base value and one additive contribution per served feature.

    The contributions are exact Shapley values of the fitted model - in
    log-odds for logistic and boosted-tree models, in probability for forests
    - so base_value plus their sum equals model_output for every application.
    """
    served = serving_frame(spark, data_dir).cache()
    model, rows = saved_scoring_model(spark, data_dir, classifier, served=served)
    return explanation_projection(model, rows)(unlabelled_rows(spark, data_dir, served), [KEY])


def select_features(spark: SparkSession, data_dir: str, out_dir: str | None = None, sparse_threshold: float = 50.0,
                    keep_top: int = 100, cutoff: float = 0.7) -> DataFrame:
    """Pick the served model's features from the full matrix.

    Drop columns with half or more missing, rank the rest by boosted-tree
    importance over seven folds, keep the top ``keep_top``, drop the less
    important member of every pair correlated beyond ``cutoff``, and re-rank
    the survivors. Returns one row per candidate feature with its importance,
    rank and the step that removed it (NULL when selected).
    """
    path = os.path.join(out_dir or job_dir(spark, "select_features"), "feature_matrix")
    feature_matrix_frame(spark, data_dir).write.parquet(path)
    matrix = spark.read.parquet(path).filter(F.col(LABEL).isNotNull())
    # Written, as Spark would otherwise carry every filter on it into hundreds of column expressions.
    sparse = written(spark, profiling.sparse_columns(matrix, sparse_threshold), "sparse_columns")
    dense = [r["column_name"] for r in sparse.filter("kept").collect() if r["column_name"] not in (KEY, LABEL)]
    numbers = set(numeric_columns(matrix))
    dense = [c for c in dense if c in numbers]
    # Both rankings read one table of assembled rows.
    folded = folded_rows(matrix, dense)
    _, imps1 = training.out_of_fold_scores(folded, params=RANKING_PARAMS, missing_flags=False)
    ranked1 = average_importances(spark.createDataFrame(imps1, "feature string, importance double, fold int"), 40, keep_top)
    top = [r["feature"] for r in ranked1.filter("selected").orderBy("rank").collect()]
    correlated = written(spark, correlation.pair_correlations_wide(matrix, top), "candidate_correlations")
    pairs = correlated.filter(F.abs(F.col("corr")) > cutoff).select("feature_a", "feature_b")
    pruned = correlation.prune_by_importance(ranked1.filter("selected").select("feature", "importance"), pairs)
    survivors = [r["feature"] for r in pruned.filter("kept").collect()]
    _, imps2 = training.out_of_fold_scores(folded, survivors, RANKING_PARAMS, missing_flags=False)
    ranked2 = average_importances(spark.createDataFrame(imps2, "feature string, importance double, fold int"), 40, len(survivors))
    all_feats = spark.createDataFrame([(c,) for c in dense], "feature string")
    sparse_out = sparse.filter(~F.col("kept")).select(F.col("column_name").alias("feature"), F.lit("sparse").alias("reason"))
    step1 = ranked1.select("feature", F.when(~F.col("selected"), F.lit("low_importance")).alias("reason1"))
    step2 = pruned.select("feature", F.when(~F.col("kept"), F.lit("correlated")).alias("reason2"))
    out = all_feats.join(step1, "feature", "left").join(step2, "feature", "left").join(
        ranked2.select("feature", "importance", "rank"), "feature", "left"
    )
    out = out.select("feature", "importance", "rank", F.coalesce("reason1", "reason2").alias("reason"))
    sparse_rows = sparse_out.select("feature", F.lit(None).cast("double").alias("importance"), F.lit(None).cast("int").alias("rank"), "reason")
    return out.unionByName(sparse_rows).withColumn("selected", F.col("reason").isNull())
