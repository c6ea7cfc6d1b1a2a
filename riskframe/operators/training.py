"""Model fitting with Spark MLlib: scoring pipelines, out-of-fold scores and searches.

A scoring model is a ``PipelineModel`` of three stages, all saveable:

1. a ``SQLTransformer`` that fills NULLs with fitted values and standardises
   each feature (constants fitted by SQL aggregates on training rows only);
2. a ``VectorAssembler``;
3. a probabilistic classifier (logistic regression, random forest or boosted
   trees).

Resampling (undersampling, SMOTE) happens on the training rows before the
classifier is fitted, so it never runs at scoring time. Class weights go
through the classifier's ``weightCol``.
"""

from __future__ import annotations

import itertools
import json
import math
import os
import random
import time
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import quoted
from riskframe.operators import metrics, preparation, sampling
from riskframe.operators.quantiles import held_out_medians
from riskframe.session import shared_dir, written

FEATURES_COL = "features"
WEIGHT_COL = "class_weight"
SAMPLING_METHODS = ("none", "undersample", "smote", "class_weight")
CLASSIFIERS = ("logistic_regression", "random_forest", "boosted_trees")


def make_classifier(name: str, params: Mapping[str, object] | None = None, weighted: bool = False, seed: int = 42):
    """A probabilistic MLlib classifier by name, with optional hyperparameters."""
    params = dict(params or {})
    if name == "logistic_regression":
        est = LogisticRegression(featuresCol=FEATURES_COL, labelCol="label", maxIter=100, **params)
    elif name == "random_forest":
        est = RandomForestClassifier(featuresCol=FEATURES_COL, labelCol="label", seed=seed, **params)
    elif name == "boosted_trees":
        est = GBTClassifier(featuresCol=FEATURES_COL, labelCol="label", seed=seed, **params)
    else:
        raise ValueError(f"unknown classifier {name!r}; expected one of {CLASSIFIERS}")
    if weighted:
        est.setWeightCol(WEIGHT_COL)
    return est


def prepared_values(features: Sequence[str], fills: Mapping[str, float], scaling: Mapping[str, tuple[float, float]]) -> list[str]:
    """SQL of each feature, filled and standardised; fitted constants are literals."""
    return [f"((coalesce(CAST(`{c}` AS DOUBLE), {fills[c]!r}) - {scaling[c][0]!r}) / {scaling[c][1]!r})" for c in features]


def preprocessing_statement(features: Sequence[str], fills: Mapping[str, float], scaling: Mapping[str, tuple[float, float]]) -> str:
    """SQL of the fill-and-standardise stage, which needs nothing but the rows."""
    values = prepared_values(features, fills, scaling)
    return "SELECT *, " + ", ".join(f"{v} AS `{c}__z`" for c, v in zip(features, values)) + " FROM __THIS__"


def prepared_vectors(data: DataFrame, features: Sequence[str], fills: Mapping[str, float], scaling: Mapping[str, tuple[float, float]],
                     *keep: str) -> DataFrame:
    """The columns ``keep`` and the vectors that the preprocessing stages make, without a column per feature in between."""
    vector = F.expr(f"array({', '.join(prepared_values(features, fills, scaling))})")
    return data.select(*keep, array_to_vector(vector).alias(FEATURES_COL))


@dataclass
class ScoringModel:
    """A fitted pipeline with its feature list, decision threshold and fitted preprocessing constants."""

    pipeline: PipelineModel
    features: list[str]
    threshold: float = 0.5
    classifier: str = "logistic_regression"
    fills: dict[str, float] = field(default_factory=dict)
    scaling: dict[str, tuple[float, float]] = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add prob_0, prob_1, predicted_class (prob_1 >= threshold) and prediction (Accepted / Rejected)."""
        out = self.pipeline.transform(df)
        p = vector_to_array(F.col("probability"))
        out = out.withColumn("prob_0", p[0]).withColumn("prob_1", p[1])
        cls = (F.col("prob_1") >= F.lit(self.threshold)).cast("int")
        out = out.withColumn("predicted_class", cls)
        return out.withColumn("prediction_label", F.when(cls == 1, F.lit("Rejected")).otherwise(F.lit("Accepted")))

    def save(self, path: str) -> None:
        """Save the model below ``path``; an earlier one there stays, but ``load`` takes the latest."""
        folder = f"pipeline-{uuid.uuid4().hex[:12]}"
        self.pipeline.save(os.path.join(path, folder))
        meta = {
            "pipeline": folder,
            "features": self.features, "threshold": self.threshold, "classifier": self.classifier,
            "fills": self.fills, "scaling": {k: list(v) for k, v in self.scaling.items()},
        }
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps(meta), time.time_ns())], "meta string, saved_at long").coalesce(1).write.mode("append").json(
            os.path.join(path, "meta")
        )

    @staticmethod
    def load(spark, path: str) -> "ScoringModel":
        """The model last saved below ``path``; FileNotFoundError if none was saved there completely."""
        try:
            saved = spark.read.schema("meta string, saved_at long").json(os.path.join(path, "meta")).orderBy(F.col("saved_at").desc()).first()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            saved = None
        if saved is None:
            raise FileNotFoundError(path)
        meta = json.loads(saved["meta"])
        return ScoringModel(
            PipelineModel.load(os.path.join(path, meta["pipeline"])), meta["features"], meta["threshold"], meta["classifier"],
            meta["fills"], {k: tuple(v) for k, v in meta["scaling"].items()},
        )


def resample(vectors: DataFrame, key: str, method: str, strategy: float | dict = 1.0, seed: int = 42, minority: int = 1) -> DataFrame:
    """Preprocessed training rows after the sampling method; 'class_weight' adds balancing weights instead.

    ``strategy`` is the wanted ratio of the minority to the majority, or a number of rows per class.
    """
    if method not in SAMPLING_METHODS:
        raise ValueError(f"unknown sampling method {method!r}; expected one of {SAMPLING_METHODS}")
    if method == "undersample":
        return sampling.undersample(vectors, key, "label", strategy)
    if method == "smote":
        synth = sampling.smote_vectors(vectors, key, "label", FEATURES_COL, minority, strategy, seed=seed)
        synth = synth.select(F.lit(minority).alias("label"), array_to_vector(FEATURES_COL).alias(FEATURES_COL))
        return vectors.select("label", FEATURES_COL).unionByName(synth)
    if method == "class_weight":
        w = sampling.class_weights(vectors, "label").select("label", F.col("weight").alias(WEIGHT_COL))
        return vectors.join(F.broadcast(w), "label")
    return vectors


def feature_arrays(data: DataFrame, features: Sequence[str], *keep: str | Column) -> DataFrame:
    """The columns ``keep`` and all features as one array ``values`` of doubles."""
    return data.select(*keep, F.expr(f"array({', '.join(f'CAST({quoted(c)} AS DOUBLE)' for c in features)})").alias("values"))


def fit_fill_values_fast(train: DataFrame, features: Sequence[str], strategy: str) -> dict[str, float]:
    """Fill values for model fitting: 'lower_median' is the lower middle value, others as in preparation."""
    if strategy == "lower_median":
        return dict(zip(features, [m or 0.0 for m in held_out_medians(feature_arrays(train, features, F.lit(0).alias("fold")))[None]]))
    return preparation.collect_fill_values(preparation.fit_fill_values(train, features, [strategy]), strategy)


def fit_preprocessing(train: DataFrame, features: Sequence[str], fill_strategy: str = "lower_median",
                      fills: Mapping[str, float] | None = None, scaling: Mapping[str, tuple[float, float]] | None = None):
    """Fitted fill-and-scale stage plus assembler, as a PipelineModel, with the fitted constants.

    ``fills`` and ``scaling`` may carry constants already fitted for the same rows.
    """
    features = list(features)
    fills = fills or fit_fill_values_fast(train, features, fill_strategy)
    scaling = scaling or preparation.collect_scaling(preparation.fit_scaling(preparation.apply_fill_values(train, fills), features))
    stage1 = SQLTransformer(statement=preprocessing_statement(features, fills, scaling))
    assembler = VectorAssembler(inputCols=[f"{c}__z" for c in features], outputCol=FEATURES_COL, handleInvalid="keep")
    return Pipeline(stages=[stage1, assembler]).fit(train.limit(0)), fills, scaling


def fit_classifier(vectors: DataFrame, key: str, classifier: str, params: Mapping[str, object] | None = None, sampling_method: str = "none",
                   sampling_strategy: float | dict = 1.0, seed: int = 42):
    """The classifier fitted on prepared vectors (key, label, features) after the sampling method."""
    est = make_classifier(classifier, params, weighted=sampling_method == "class_weight", seed=seed)
    return est.fit(resample(vectors, key, sampling_method, sampling_strategy, seed))


def fit_scoring_model(
    train: DataFrame,
    key: str,
    features: Sequence[str],
    classifier: str = "logistic_regression",
    params: Mapping[str, object] | None = None,
    sampling_method: str = "none",
    fill_strategy: str = "lower_median",
    threshold: float = 0.5,
    seed: int = 42,
    prep=None,
    sampling_strategy: float | dict = 1.0,
) -> ScoringModel:
    """Fit fill values and scaling on ``train`` (columns key, label, features), resample, fit the classifier.

    ``prep`` may carry an already fitted (preprocessing model, fills, scaling)
    for the same training rows, so a search does not refit it per candidate.
    """
    features = list(features)
    prep_model, fills, scaling = prep or fit_preprocessing(train, features, fill_strategy)
    vectors = prepared_vectors(train, features, fills, scaling, key, "label")
    clf = fit_classifier(vectors, key, classifier, params, sampling_method, sampling_strategy, seed)
    pipeline = PipelineModel(stages=list(prep_model.stages) + [clf])
    return ScoringModel(pipeline, features, threshold, classifier, fills, scaling)


@dataclass(frozen=True)
class FoldTable:
    """Rows dealt to folds 1..n with all features in one array, written once for any number of fits.

    ``fills`` has, for each fold held out, the median of every feature over the other folds.
    """

    rows: DataFrame
    key: str
    features: list[str]
    fills: dict[int, list[float]]

    def fitted_on_others(self, fold: int, features: Sequence[str], missing_flags: bool) -> DataFrame:
        """All rows as vectors of ``features``, missing values filled from the folds other than ``fold``, with flags for them if wanted."""
        places = [self.features.index(c) for c in features]
        chosen = "values" if places == list(range(len(self.features))) else f"transform(array({', '.join(map(str, places))}), i -> values[i])"
        fills = ", ".join(f"{self.fills[fold][i]!r}D" for i in places)
        vector = f"zip_with({chosen}, array({fills}), (v, fill) -> coalesce(v, fill))"
        if missing_flags:
            vector = f"concat({vector}, transform({chosen}, v -> CAST(v IS NULL AS DOUBLE)))"
        return self.rows.select(self.key, "label", "fold", array_to_vector(F.expr(vector)).alias(FEATURES_COL))


def fold_table(data: DataFrame, key: str, features: Sequence[str]) -> FoldTable:
    """Write the rows of ``data`` (key, label, fold and the features) for cross-validated fits.

    Every row counts towards the medians of all folds but its own.
    """
    features = list(features)
    rows = written(data.sparkSession, feature_arrays(data, features, key, "label", "fold"), "fold_rows")
    fills = {fold: [m or 0.0 for m in medians] for fold, medians in held_out_medians(rows).items() if fold is not None}
    return FoldTable(rows, key, features, fills)


# Boosted trees for scores, and the number of folds that are fitted at the same time.
BOOSTING_PARAMS = {"maxIter": 30, "maxDepth": 4, "stepSize": 0.1, "featureSubsetStrategy": "all"}
FITS_AT_ONCE = 7
# Values that boosted fits running at the same time may hold together, at four bytes each.
VALUES_AT_ONCE = 500_000_000


def fits_at_once(rows: int, columns: int) -> int:
    """How many folds to fit at the same time: each fit keeps a copy of its rows, so large ones take turns."""
    return max(1, min(FITS_AT_ONCE, VALUES_AT_ONCE // max(1, rows * columns)))


def out_of_fold_scores(
    table: FoldTable,
    features: Sequence[str] | None = None,
    params: Mapping[str, object] | None = None,
    seed: int = 42,
    missing_flags: bool = True,
) -> tuple[DataFrame, list[tuple[str, float, int]]]:
    """Boosted-tree scores for every row from the model trained on the other folds.

    Missing values are filled with the training folds' approximate medians and flagged by
    indicators, since the trees need complete vectors. ``features`` may name some of the
    table's features. The fold models are independent Spark jobs and are fitted concurrently, as far as memory allows.
    Returns the scored rows (key, label, fold, score) and importances (feature, importance, fold).
    """
    features = list(features or table.features)
    shared_dir(table.rows.sparkSession)  # iterative tree fits checkpoint their state to the shared folder

    def one_fold(fold: int):
        rows = table.fitted_on_others(fold, features, missing_flags)
        est = GBTClassifier(featuresCol=FEATURES_COL, labelCol="label", seed=seed, **(params or BOOSTING_PARAMS))
        model = est.fit(rows.where(F.col("fold") != fold))
        scored = model.transform(rows.where(F.col("fold") == fold)).select(
            table.key, "label", "fold", vector_to_array("probability")[1].alias("score"))
        # With flags, a feature has two places in the vector, one after all values.
        gained = model.featureImportances.toArray().reshape(-1, len(features)).sum(axis=0)
        return scored, [(c, float(v), fold) for c, v in zip(features, gained)]

    with ThreadPoolExecutor(max_workers=fits_at_once(table.rows.count(), len(features) * (1 + missing_flags))) as pool:
        results = list(pool.map(one_fold, sorted(table.fills)))
    return reduce(DataFrame.unionByName, [scored for scored, _ in results]), [row for _, rows in results for row in rows]


def param_candidates(grid: Mapping[str, Sequence[object]], search_type: str, n_iter: int = 10, seed: int = 42) -> list[dict]:
    """Every grid combination ('grid'), or ``n_iter`` of them drawn with a seed ('random')."""
    keys = sorted(grid)
    combos = [dict(zip(keys, vals)) for vals in itertools.product(*[grid[k] for k in keys])]
    if search_type == "grid":
        return combos
    if search_type == "random":
        rng = random.Random(seed)
        return combos if n_iter >= len(combos) else rng.sample(combos, n_iter)
    raise ValueError(f"unknown search type {search_type!r}; expected 'grid' or 'random'")


def prepared_folds(train: DataFrame, key: str, features: Sequence[str], folds: int, seed: int) -> tuple[DataFrame, dict[int, tuple]]:
    """``train`` with seeded-hash folds from 1, and for each fold the other rows with the preprocessing fitted on them.

    Fold 0 stands for all rows, for the final fit. The rows are written once, as every fit reads them
    many times, and the medians and scales of all folds are found together.
    """
    dealt = preparation.assign_folds(train, key, folds, salt=f"cv:{seed}:").select(key, "label", *features, "fold")
    rows = written(train.sparkSession, dealt, "search_rows")
    medians = held_out_medians(feature_arrays(rows, features, "fold"))

    fills = {fold: dict(zip(features, [m or 0.0 for m in medians.get(fold, medians[None])])) for fold in range(folds + 1)}
    scaling = held_out_scaling(rows, features, fills)
    others = {fold: rows.where(F.col("fold") != fold) for fold in fills}
    return rows, {fold: (others[fold], fit_preprocessing(others[fold], features, fills=fills[fold], scaling=scaling[fold])) for fold in fills}


def held_out_scaling(rows: DataFrame, features: Sequence[str], fills: Mapping[int, Mapping[str, float]]) -> dict[int, dict[str, tuple[float, float]]]:
    """Mean and scale of every feature over the rows outside each fold of ``fills``, missing values filled with that fold's value.

    One pass describes the values of each feature in each fold; what lies outside a fold is put
    together from these. A feature with one value everywhere has scale 1.
    """
    cells = feature_arrays(rows, features, "fold").select("fold", F.posexplode("values").alias("column", "value"))
    found = cells.groupBy("column", "fold").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("variance"), F.min("value").alias("low"),
        F.max("value").alias("high"), F.count_if(F.col("value").isNull()).alias("missing")).collect()

    def outside(fold: int, column: int) -> tuple[float, float]:
        there = [r for r in found if r["column"] == column and r["fold"] != fold]
        fill = fills[fold][features[column]]
        parts = [(r["n"], r["mean"], r["variance"], r["low"], r["high"]) for r in there if r["n"]]
        parts += [(r["missing"], fill, 0.0, fill, fill) for r in there if r["missing"]]
        if not parts:
            return 0.0, 1.0
        low, high = min(p[3] for p in parts), max(p[4] for p in parts)
        if low == high:
            return low, 1.0
        count = sum(p[0] for p in parts)
        mean = sum(n * m for n, m, *_ in parts) / count
        return mean, math.sqrt(sum(n * (v + (m - mean) ** 2) for n, m, v, *_ in parts) / count) or 1.0

    return {fold: {c: outside(fold, i) for i, c in enumerate(features)} for fold in fills}


def held_out_predictions(folded: DataFrame, prepared: Mapping[int, tuple], key: str, features: Sequence[str],
                         candidates: Sequence[tuple[str, Mapping[str, object]]], at_once: int, seed: int, sampling_method: str = "none",
                         sampling_strategy: float | dict = 1.0) -> DataFrame:
    """Score every row by each candidate (classifier, parameters), fitted on the other folds: (candidate, fold, label, prob_1).

    Candidates x folds are independent fits and run concurrently. Those of one fold share its
    prepared vectors, and then score its rows in one pass.
    """
    folds = [fold for fold in sorted(prepared) if fold]
    vectors = {fold: prepared_vectors(rows, features, fills, scaling, key, "label").persist(StorageLevel.MEMORY_AND_DISK)
               for fold, (rows, (_, fills, scaling)) in prepared.items() if fold}

    def fitted(job: tuple[tuple[str, Mapping[str, object]], int]):
        (classifier, params), fold = job
        return fit_classifier(vectors[fold], key, classifier, params, sampling_method, sampling_strategy, seed)

    try:
        with ThreadPoolExecutor(max_workers=max(1, at_once)) as pool:
            list(pool.map(lambda prepared_rows: prepared_rows.count(), vectors.values()))  # prepares them before several fits ask for the same rows
            models = list(pool.map(fitted, itertools.product(candidates, folds)))
    finally:
        for prepared_rows in vectors.values():
            prepared_rows.unpersist()
    scored = []
    for at, fold in enumerate(folds):
        _, (_, fills, scaling) = prepared[fold]
        rows = prepared_vectors(folded.where(F.col("fold") == fold), features, fills, scaling, "fold", "label")
        for i, model in enumerate(models[at :: len(folds)]):
            rows = model.setProbabilityCol(f"probability_{i}").setRawPredictionCol("").setPredictionCol("").transform(rows)
        each = [F.struct(F.lit(i).alias("candidate"), vector_to_array(f"probability_{i}")[1].alias("prob_1")) for i in range(len(candidates))]
        scored.append(rows.select("fold", "label", F.inline(F.array(*each))))
    return written(folded.sparkSession, reduce(DataFrame.unionByName, scored), "candidate_scores")


SCORING_METRICS = ("custom_cost", "fbeta", "roc_auc", "accuracy", "precision", "recall", "f1")


def score_predictions(pred: DataFrame, scoring_metric: str, threshold: float = 0.5, beta: float = 2.0,
                      fp_weight: float = metrics.FP_WEIGHT, fn_weight: float = metrics.FN_WEIGHT,
                      group_cols: Sequence[str] = ()) -> DataFrame:
    """One metric per group of a prediction table (label, prob_1); ROC AUC is exact over the scores."""
    if scoring_metric not in SCORING_METRICS:
        raise ValueError(f"unknown scoring metric {scoring_metric!r}; expected one of {SCORING_METRICS}")
    if scoring_metric == "roc_auc":
        return metrics.exact_auc(pred, "prob_1", "label", group_cols).select(*group_cols, F.col("auc").alias("value"))
    counts = metrics.confusion_counts(pred, "label", F.col("prob_1") >= F.lit(threshold), group_cols)
    m = metrics.metric_columns(beta, fp_weight, fn_weight)
    return counts.select(*group_cols, m[scoring_metric].alias("value"))


def lower_is_better(scoring_metric: str) -> bool:
    return scoring_metric == "custom_cost"


def cross_validated_search(
    train: DataFrame,
    key: str,
    features: Sequence[str],
    classifier: str,
    grid: Mapping[str, Sequence[object]],
    search_type: str = "grid",
    scoring_metric: str = "custom_cost",
    beta: float = 2.0,
    cv_folds: int = 3,
    n_iter: int = 10,
    sampling_method: str = "none",
    seed: int = 42,
    parallelism: int = 6,
    sampling_strategy: float | dict = 1.0,
) -> tuple[list[dict], ScoringModel]:
    """Score every candidate by cross-validation on seeded-hash folds, then refit the best on all rows.

    Resampling happens inside each training fold only; validation folds keep
    their real class balance. Candidates x folds are independent fits and run
    concurrently. Returns per-candidate results and the refitted best model.
    """
    cands = param_candidates(grid, search_type, n_iter, seed)
    shared_dir(train.sparkSession)
    folded, prepared = prepared_folds(train, key, features, cv_folds, seed)
    predictions = held_out_predictions(folded, prepared, key, features, [(classifier, params) for params in cands], parallelism, seed,
                                       sampling_method, sampling_strategy)
    scores = score_predictions(predictions, scoring_metric, beta=beta, group_cols=["candidate", "fold"]).orderBy("candidate", "fold").collect()
    results = []
    for i, p in enumerate(cands):
        vals = [r["value"] for r in scores if r["candidate"] == i and r["value"] is not None]
        results.append({"candidate": i, "params": json.dumps(p, sort_keys=True), "mean_score": sum(vals) / len(vals) if vals else None})
    ok = [r for r in results if r["mean_score"] is not None]
    sign = 1 if lower_is_better(scoring_metric) else -1
    best = min(ok, key=lambda r: (sign * r["mean_score"], r["candidate"])) if ok else results[0]
    for r in results:
        r["is_best"] = r["candidate"] == best["candidate"]
    rows, prep = prepared[0]
    final = fit_scoring_model(rows, key, features, classifier, json.loads(best["params"]), sampling_method, seed=seed, prep=prep,
                              sampling_strategy=sampling_strategy)
    return results, final


def search_classifiers(
    train: DataFrame,
    key: str,
    features: Sequence[str],
    grids: Mapping[str, Mapping[str, Sequence[object]]],
    cv_folds: int = 3,
    fp_weight: float = metrics.FP_WEIGHT,
    fn_weight: float = metrics.FN_WEIGHT,
    seed: int = 42,
) -> tuple[list[dict], ScoringModel]:
    """Find the classifier and parameters with the lowest cross-validated business cost, and refit them on all rows.

    ``grids`` has the parameters to try for each kind of classifier. A candidate scores every
    row by a model that was fitted without it, and is judged by the cost at the threshold
    that suits those scores best: at a fixed threshold, models of a rare class would all look
    alike. The costs of all candidates come from one sweep. Returns the candidates with
    their cost, best first, and the refitted model; on equal cost the one listed first wins.
    """
    candidates = [(name, params) for name, grid in grids.items() for params in param_candidates(grid, "grid")]
    shared_dir(train.sparkSession)
    folded, prepared = prepared_folds(train, key, features, cv_folds, seed)
    scores = held_out_predictions(folded, prepared, key, features, candidates, FITS_AT_ONCE, seed)
    sweep = metrics.threshold_sweep(scores, "prob_1", "label", ["candidate"], fp_weight=fp_weight, fn_weight=fn_weight)
    costs = sorted((r["cost"], r["candidate"]) for r in sweep.groupBy("candidate").agg(F.min("custom_cost").alias("cost")).collect())
    ranked = [{"classifier": candidates[i][0], "params": candidates[i][1], "cost": cost} for cost, i in costs]
    rows, prep = prepared[0]
    return ranked, fit_scoring_model(rows, key, features, ranked[0]["classifier"], ranked[0]["params"], seed=seed, prep=prep)
