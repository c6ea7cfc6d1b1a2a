"""Language identification by the nearest of several centroids per language.

A text is the TF-IDF vector of its letter pairs and triples, scaled to length 1. The
training texts of each language are clustered, and a text gets the language of the
centroid with the highest cosine. A text that is far from every centroid, for its length,
is rejected.

The model is fitted on at most SAMPLE texts of each language, picked by a hash of
their keys; languages are predicted for all texts, from the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.session import written
from riskframe.sources.tables import read_raw

# Training texts per language, and clusters that they form.
SAMPLE = 400
CLUSTERS = 4
SMALLEST = 0.05
FEATURES = 1 << 14
UNDETERMINED = "und"
# A short text shows little of its language: with n letter pairs and triples, a text in a known
# language reaches a cosine of about sqrt(n / (n + HALF_SHOWN)). It is rejected below the share
# NEAR_ENOUGH of that, where texts in other languages of the same script lie.
HALF_SHOWN = 380
NEAR_ENOUGH = 0.22
# Texts turned into vectors at a time.
_ROWS = 256
# Letters hashed at a time, so that a very long text needs no more memory.
_LETTERS = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For each code point: itself if it is a letter, else a blank."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], np.uint32)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed letter pairs and triples, with one blank between words; None without any letter."""
    codes = _letters()[np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")]
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
    if len(codes) < 2:
        return None
    counts = np.zeros(FEATURES, np.float32)
    for i in range(0, len(codes), _LETTERS):
        c = codes[i : i + _LETTERS + 2]
        pairs = c[:-1] * np.uint32(0x9E3779B1) + c[1:] * np.uint32(0x85EBCA6B)
        triples = pairs[:-1] * np.uint32(0xC2B2AE35) + c[2:] * np.uint32(0x27D4EB2F)
        for grams in (pairs[:_LETTERS], triples[:_LETTERS]):
            counts += np.bincount(grams >> np.uint32(18), minlength=FEATURES)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _vectors(counts: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(np.stack(counts)) * idf)


def _count_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = [ngram_counts(t) for t in batch["text"]]
        some = [c is not None for c in counts]
        found = [np.flatnonzero(c) for c in counts if c is not None]
        yield pd.DataFrame({"lang": batch["lang"][some], "feature": found, "times": [c[f] for c, f in zip((c for c in counts if c is not None), found)]})


def cluster(vectors: np.ndarray, clusters: int) -> np.ndarray:
    """Group of each unit vector by spherical k-means.

    Starts from vectors at evenly spaced distances from the mean. Groups of less than
    SMALLEST of all vectors are outliers, whose members join the nearest other group.
    """
    order = np.argsort(vectors @ vectors.mean(axis=0), kind="stable")
    means = vectors[order[[int(len(order) * (i + 0.5) / clusters) for i in range(clusters)]]]
    group = np.full(len(vectors), -1)
    for _ in range(20):
        last, group = group, (vectors @ means.T).argmax(axis=1)
        if (group == last).all():
            break
        means = _unit(np.stack([vectors[group == i].sum(axis=0) if (group == i).any() else means[i] for i in range(len(means))]))
    large = np.flatnonzero(np.bincount(group, minlength=clusters) >= SMALLEST * len(vectors))
    return large[(vectors @ means[large].T).argmax(axis=1)]


def _fit_language(idf: np.ndarray, clusters: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((len(rows), FEATURES), np.float32)
        for i, (feature, times) in enumerate(zip(rows["feature"], rows["times"])):
            counts[i, feature] = times
        vectors = _vectors(list(counts), idf)
        group = cluster(vectors, clusters)
        out = []
        for g in np.unique(group):
            out.append((rows["lang"].iloc[0], _unit(vectors[group == g].sum(axis=0, keepdims=True))[0]))
        return pd.DataFrame(out, columns=["lang", "centroid"])

    return run


class LanguageModel:
    """Centroids with their languages, and the weight of each feature."""

    def __init__(self, languages: list[str], centroids: np.ndarray, idf: np.ndarray):
        self.languages, self.centroids, self.idf = np.array(languages, object), centroids, idf

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """Language, cosine and rejection of each text."""
        language = np.full(len(texts), UNDETERMINED, object)
        score, rejected = np.zeros(len(texts)), np.ones(len(texts), bool)
        for first in range(0, len(texts), _ROWS):
            counts = [ngram_counts(t) for t in texts[first : first + _ROWS]]
            at = np.array([first + i for i, c in enumerate(counts) if c is not None], int)
            if len(at) and len(self.languages):
                cosine = _vectors([c for c in counts if c is not None], self.idf) @ self.centroids.T
                best = cosine.argmax(axis=1)
                score[at] = np.clip(cosine.max(axis=1), 0, 1)
                language[at] = self.languages[best]
                length = np.array([c.sum() for c in counts if c is not None])
                rejected[at] = score[at] < NEAR_ENOUGH * np.sqrt(length / (length + HALF_SHOWN))
        return pd.DataFrame({"lang_pred": language, "score": score, "rejected": rejected})


def fit_language_model(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = SAMPLE,
                       clusters: int = CLUSTERS) -> LanguageModel:
    """Fit centroids on up to ``sample`` texts of each language; rows without a language or key are not used.

    Rows that share a key are told apart by their language.
    """
    spark = docs.sparkSession
    known = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang")).where("key IS NOT NULL AND lang IS NOT NULL")
    draw = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    picked = known.withColumn("nth", F.row_number().over(draw)).where(F.col("nth") <= sample).select("key", "lang")
    rows = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    texts = rows.join(F.broadcast(picked), ["key", "lang"], "left_semi").select("lang", "text")
    counted = written(spark, texts.mapInPandas(_count_rows, "lang string, feature array<int>, times array<float>"), "language_sample")
    n = counted.count()
    idf = np.ones(FEATURES, np.float32)
    for r in counted.select(F.explode("feature").alias("feature")).groupBy("feature").count().collect():
        idf[r["feature"]] = np.log((1 + n) / (1 + r["count"])) + 1
    fitted = counted.groupBy("lang").applyInPandas(_fit_language(idf, clusters), "lang string, centroid array<float>")
    found = sorted(fitted.collect(), key=lambda r: (r["lang"], r["centroid"]))
    centroids = np.array([r["centroid"] for r in found], np.float32).reshape(len(found), FEATURES)
    return LanguageModel([r["lang"] for r in found], centroids, idf)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine with the nearest centroid) and ``rejected`` to every row.

    A text that is NULL or has no letter gets ``und``, a score of 0 and is rejected; so does
    every text if the model was fitted on no text. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(list(texts))

    docs = docs.drop("lang_pred", "score", "rejected")
    return docs.select("*", predicted(F.col(text)).alias("_predicted")).select(*[F.col(f"`{c}`") for c in docs.columns], "_predicted.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from a model that never saw the held-out quarter of them."""
    docs = read_raw(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score", "rejected")
