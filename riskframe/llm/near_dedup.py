"""Near duplicates through min-max hashing.

A permutation of all shingles gives a text two values: the smallest and the
largest shingle under it. Both agree between two texts with a probability equal
to their resemblance (intersection over union of the shingle sets), so half the
hash evaluations of plain min-hashing fill a signature. The signature is cut
into bands; texts that share a band are compared on their full shingle sets.

Texts with equal shingle sets count as one from the start. A band can still be
shared by a large share of all texts, so not all its pairs are compared:

1. every text of a band is compared with one hub, the smallest id;
2. where texts of different groups still share a band, with another hub;
3. where they still do, the texts outside the band's largest group are compared with all
   texts of the band. This is done inside tasks that hold a bounded block of both, so
   only links leave them, not pairs.

Links found so far join groups after each step, so a large set of near copies
costs a few comparisons per text, while no pair that shares a band and could
join two groups is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from riskframe.llm.words import in_parts, shingle_set
from riskframe.session import written
from riskframe.sources.tables import read_raw

# 40 bands of 6 values: two texts at a resemblance of 0.8 share none with a probability below 1 in 100,000.
BANDS = 40
BAND_VALUES = 6
PERMUTATIONS = BANDS * BAND_VALUES // 2
_MULTIPLIERS = np.random.default_rng(7).integers(0, 2**64, PERMUTATIONS, np.uint64) | np.uint64(1)
_BAND_MIX = np.random.default_rng(8).integers(0, 2**64, (BANDS, BAND_VALUES), np.uint64) | np.uint64(1)
_BAND_NAME = np.random.default_rng(9).integers(0, 2**64, BANDS, np.uint64)
# Texts outside the largest group of a band, and texts of the whole band, that one task compares.
OUTSIDE_TEXTS = 500
BLOCK_TEXTS = 5000
# Shingles hashed at a time, to bound memory for very long texts.
_BLOCK = 4096


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest value under every permutation, for a set that is not empty."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for i in range(0, len(shingles), _BLOCK):
        values = _MULTIPLIERS[:, None] * shingles[None, i : i + _BLOCK]
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return np.concatenate([low, high])


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; each band holds as many smallest as largest values."""
    values = signature.reshape(2, BANDS, BAND_VALUES // 2).transpose(1, 0, 2).reshape(BANDS, BAND_VALUES)
    return ((values * _BAND_MIX).sum(axis=1, dtype=np.uint64) ^ _BAND_NAME).view(np.int64)


def _signatures(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            sets = [shingle_set(t, width) for t in batch["text"]]
            yield pd.DataFrame({
                "id": batch["id"],
                "n_shingles": [len(s) for s in sets],
                "set_key": [xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bands": [band_keys(min_max_signature(s)) if len(s) else None for s in sets],
            })

    return run


def _confirmed(width: int, percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = lru_cache(maxsize=8)(lambda text: shingle_set(text, width))
        for batch in batches:
            linked = []
            for a, b in zip(batch["a_text"], batch["b_text"]):
                x, y = shingles(a), shingle_set(b, width)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[linked, ["a", "b"]]

    return run


def _with_group(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """Band, id and present group of every text that shares a band."""
    return shared.select("band", "id").join(labels, "id", "left").select("band", "id", F.coalesce("component", "id").alias("component"))


def _blocks(held: DataFrame) -> DataFrame:
    """Bands that hold several groups, as blocks to compare: band, block, against, id, component, outside.

    In each block, the texts marked as ``outside`` the largest group meet texts of the whole
    band. Bands with the same texts are taken once.
    """
    groups = held.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("ids"))
    bands = groups.groupBy("band").agg(F.sum("n").alias("texts"), F.max("n").alias("most"), F.max_by("component", F.struct("n", "component")).alias("largest"),
                                       F.bit_xor("ids").alias("ids")).where("most < texts")
    bands = bands.groupBy("texts", "ids").agg(F.min(F.struct("band", "largest", "most")).alias("b")).select(
        "b.band", "b.largest", F.ceil((F.col("texts") - F.col("b.most")) / OUTSIDE_TEXTS).alias("blocks"), F.ceil(F.col("texts") / BLOCK_TEXTS).alias("ranges"))
    rows = held.join(bands, "band").withColumn("outside", F.col("component") != F.col("largest"))
    whole = "transform(sequence(0, blocks - 1), i -> struct(i AS block, pmod(xxhash64(id), ranges) AS against, false AS outside))"
    outside = "transform(sequence(0, ranges - 1), i -> struct(pmod(xxhash64(id, 1), blocks) AS block, i AS against, true AS outside))"
    sent = F.when(F.col("outside"), F.concat(F.expr(whole), F.expr(outside))).otherwise(F.expr(whole))
    return rows.select("band", "id", "component", F.explode(sent).alias("to")).select("band", "id", "component", "to.*")


def _linked_in_block(width: int, percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        whole, outside = rows[~rows["outside"]], rows[rows["outside"]]
        links = []
        if len(whole) and len(outside):
            sets = [shingle_set(t, width) for t in whole["text"]]
            sizes, everything = np.array(list(map(len, sets))), np.concatenate(sets)
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            ids, group = whole["id"].to_numpy(), whole["component"].to_numpy(copy=True)
            for one, own, text in zip(outside["id"], outside["component"], outside["text"]):
                shingles = shingle_set(text, width)
                at = np.minimum(np.searchsorted(shingles, everything), len(shingles) - 1)
                both = np.add.reduceat((shingles[at] == everything).astype(np.int64), starts)
                now = group[ids == one]
                own = now[0] if len(now) else own
                for i in np.flatnonzero((100 * both >= percent * (sizes + len(shingles) - both)) & (group != own)):
                    if group[i] != own:
                        links.append((one, ids[i]))
                        group[group == group[i]] = own
        return pd.DataFrame(links, columns=["a", "b"])

    return run


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: (id, component).

    Ids take the smallest label among their neighbours, then the label of their label,
    until nothing changes.
    """
    edges = written(spark, links.select("a", "b").union(links.select("b", "a")).distinct(), "near_edges")
    labels = written(spark, edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "near_labels")
    while True:
        around = edges.join(labels, edges["b"] == labels["id"]).groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        nearer = labels.join(around, "id").select("id", F.col("component").alias("was"), F.least("component", "near").alias("step"))
        onward = labels.select(F.col("id").alias("step"), F.col("component").alias("far"))
        moved = written(spark, nearer.join(onward, "step").select("id", "was", F.least("step", "far").alias("component")), "near_labels")
        labels = moved.select("id", "component")
        if moved.where("component != was").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 2, percent: int = 80) -> DataFrame:
    """The group of nearly identical texts that each document belongs to.

    Words are separated by ASCII white space, with A-Z in lower case; shingles are runs
    of ``width`` words. Two texts are linked when their shingle sets share at least
    ``percent`` per cent of their union, and a group is all that links reach. Returns one
    row per row of ``docs``: ``key``, ``n_shingles``, ``component_id`` (smallest key of the
    group) and ``kept`` (the row that stays).

    A text without words, or NULL, is linked with nothing. A row with a NULL key joins its
    text's group but never names it. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    signed = written(spark, texts.mapInPandas(_signatures(width), f"id {kind}, n_shingles long, set_key binary, bands array<long>"), "near_signatures")
    distinct = signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_key").agg(F.min("id").alias("id"), F.any_value("bands").alias("bands"))
    distinct = written(spark, distinct, "near_sets")

    banded = distinct.select("id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").select("band", "hub")
    shared = written(spark, banded.join(hubs, "band"), "near_bands")
    compared = written(spark, texts.join(shared.select("id").distinct(), "id"), "near_texts")
    a, b = compared.toDF("a", "a_text"), compared.toDF("b", "b_text")

    pairs = written(spark, shared.where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(), "near_pairs")
    confirm = lambda p: written(spark, p.join(a, "a").join(b, "b").mapInPandas(_confirmed(width, percent), f"a {kind}, b {kind}"), "near_links")
    links = confirm(pairs)
    labels = components(spark, links)

    held = _with_group(shared, labels)
    hub = F.min_by(F.struct("id", "component"), F.xxhash64("id", "band"))
    mixed = held.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), hub.alias("other")).where("low != high")
    across = held.join(mixed, "band").where("component != other.component")
    across = across.select(F.least("id", "other.id").alias("a"), F.greatest("id", "other.id").alias("b")).distinct().join(pairs, ["a", "b"], "left_anti")
    links = links.union(confirm(across))
    labels = components(spark, links)

    blocks = _blocks(written(spark, _with_group(shared, labels), "near_left"))
    rest = blocks.join(compared, "id").groupBy("band", "block", "against").applyInPandas(_linked_in_block(width, percent), f"a {kind}, b {kind}")
    rest = written(spark, rest, "near_links")
    if not rest.isEmpty():
        labels = components(spark, links.union(rest))

    named = distinct.select("set_key", "id").join(labels, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    rows = signed.select("id", "n_shingles", "set_key").join(named, "set_key", "left")
    group = F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component"))
    return rows.select(F.col("id").alias(key), "n_shingles", group.alias("component_id"), F.col("id").eqNullSafe(group).alias("kept"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of nearly identical texts it belongs to and whether it is the one that stays."""
    return near_duplicates(read_raw(spark, data_dir, "documents"))
