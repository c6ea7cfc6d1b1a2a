"""The corpus pipeline: from crawled documents to packed training sequences.

Each stage is a function of (spark, docs, sf_dir) that returns the documents it
keeps, with their columns; the last one returns the place of each document in the
training sequences. ``run`` applies them in order, writing what each stage returns to
shared storage before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm import exact_dedup, language, mixing, near_dedup, packing
from riskframe.llm.rows import numbered
from riskframe.session import written


def _without_copies(docs: DataFrame, judge: Callable[[DataFrame, str], DataFrame], nulls_last: bool = False) -> DataFrame:
    """The rows that ``judge`` keeps; it is given the rows and the column that tells them apart."""
    rows = numbered(docs, "doc_id", "_row", nulls_last)
    return rows.join(judge(rows, "_row").where("NOT kept").select("_row"), "_row", "left_anti").select(*docs.columns)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages of the corpus, such as texts without letters."""
    model = language.fit_language_model(docs)
    return language.identify(docs, model).where("NOT rejected").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts: the one with the largest id."""
    return _without_copies(docs, exact_dedup.duplicate_groups)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of texts that share four fifths of their five-word shingles: the one with the smallest id."""
    return _without_copies(docs, lambda rows, key: near_dedup.near_duplicates(rows, key, width=5, percent=80), nulls_last=True)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source reaches its weight in the mix."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document, or piece of a long one, its place in a training sequence."""
    return packing.pack(docs)


STAGES = [
    ("language", identify_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
