"""Ranked search for the documents that share the most telling terms with a query.

Documents are indexed in shards, each small enough for one task: for every term the
documents that hold it and how often. A query goes to all shards, and its best documents
are merged. A term's weight falls with the number of documents that hold it, and its
impact on a document grows with its count there and falls with the document's length.

Within a shard, terms are added up from the rarest to the most common. What the remaining
terms can still add is bounded, and once that is less than the worst score among the best
documents so far, only documents that have already scored need to be looked at. Adding up the
largest impact of each term alone would bound this loosely, as few documents hold two terms
at their best. Terms are therefore taken in pairs, and for each pair of a query the documents
that hold both are found beforehand, with their joint impacts. The largest of these, or the
larger of the two single ones, bounds the pair; and the k-th largest is a score that the best
k documents reach at least.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.words import PART_ROWS
from riskframe.session import written
from riskframe.sources.tables import read_raw

BEST = 10
# Terms, repeats included, after which a shard is full.
SHARD_TERMS = 4_000_000
# Characters of queries that are searched for in one pass over the index.
QUERY_CHARS = 1_000_000
# Documents kept for a pair of terms, those with the largest joint impacts; more than BEST lets a search ask for more results.
PAIR_DOCUMENTS = 64

# Letters and digits stay, A-Z in lower case; other ASCII characters part terms, all others belong to them.
_FOLDED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in their order."""
    return text.translate(_FOLDED).split() if text else []


def _posting_lists(numbers: dict[bytes, int], codes: list[np.ndarray], keys: list[pa.Array], shard: int) -> pa.RecordBatch:
    """A row for the documents of a shard, sorted by key, and one for each term."""
    held = pa.concat_arrays(keys)
    order = pc.sort_indices(held, null_placement="at_end").to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    lengths = np.fromiter(map(len, codes), np.int64, len(codes))
    found, counts = np.unique(np.concatenate(codes) << 32 | np.repeat(place, lengths), return_counts=True)
    ends = np.searchsorted(found, np.arange(1, len(numbers) + 1) << 32)
    n = len(order)
    listed = lambda offsets, values: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(numbers) + 1, shard)),
        pa.concat_arrays([pa.nulls(1, pa.string()), pa.array(list(numbers), pa.binary()).cast(pa.string())]),
        listed(np.append([0], np.full(len(numbers) + 1, n)), held.take(pa.array(order))),
        listed(np.concatenate([[0, 0], ends]), pa.array((found & 0xFFFFFFFF).astype(np.int32))),
        listed(np.concatenate([[0, n], n + ends]), pa.array(np.concatenate([lengths[order], counts]).astype(np.int32))),
    ], ["shard", "term", "keys", "places", "counts"])


def _indexed(shard_terms: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 24

        def empty() -> tuple[dict[bytes, int], list, list]:
            numbers: dict[bytes, int] = defaultdict()
            numbers.default_factory = numbers.__len__
            return numbers, [], []

        (numbers, codes, keys), size = empty(), 0
        for batch in batches:
            for first in range(0, len(batch), PART_ROWS):
                part = batch.slice(first, PART_ROWS)
                for text in part.column("text").cast(pa.binary()).to_pylist():
                    terms = terms_of(text)
                    codes.append(np.fromiter(map(numbers.__getitem__, terms), np.int64, len(terms)))
                    size += len(terms)
                keys.append(part.column("id"))
                if size >= shard_terms:
                    yield _posting_lists(numbers, codes, keys, shard)
                    (numbers, codes, keys), size, shard = empty(), 0, shard + 1
        if keys:
            yield _posting_lists(numbers, codes, keys, shard)

    return run


@dataclass(frozen=True)
class SearchIndex:
    """``lists``: per shard and term the ``places`` of the documents that hold it and its ``counts`` there; the row
    without a term has the ``keys`` of the shard's documents and, as counts, their lengths. ``documents`` and
    ``terms`` count the documents with a term, and all terms with repeats."""

    lists: DataFrame
    documents: int
    terms: int


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text", shard_terms: int = SHARD_TERMS) -> SearchIndex:
    """Index the whole text of every row of ``docs``, written to shared storage.

    NULL and empty texts have no terms and are never found. Rows that repeat a key are
    documents of their own; other columns are not read. An empty table gives an empty index.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"shard long, term string, keys array<{kind}>, places array<int>, counts array<int>"
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    lists = written(docs.sparkSession, rows.mapInArrow(_indexed(shard_terms), schema), "search_index")
    added = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    n, total = lists.where("term IS NULL").agg(F.sum(F.size(F.filter("counts", lambda n: n > 0))), F.sum(added)).first()
    return SearchIndex(lists, n or 0, total or 0)


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weight: int, counts: np.ndarray, lengths: np.ndarray, index_documents: int, index_terms: int) -> np.ndarray:
    """What a term adds to the score of documents that hold it ``counts`` times, in whole numbers."""
    scaled = 10 + 90 * lengths.astype(np.int64) * index_documents // index_terms
    counts = counts.astype(np.int64)
    return weight * (1_000_000_000 * counts // (1000 * counts + 8 * scaled))


def in_pairs(terms: Sequence[str]) -> list[tuple[str, ...]]:
    """Neighbouring terms two by two; the last may be alone."""
    return [tuple(terms[i : i + 2]) for i in range(0, len(terms), 2)]


class _Shard:
    """The lists of one shard as arrays: for each term the places of its documents and its impact on them."""

    def __init__(self, lists: pd.DataFrame, weights: Mapping[str, int], documents: int, terms: int):
        about = lists[lists["term"].isna()].iloc[0]
        self.keys, lengths = about["keys"], about["counts"]
        self.lists = {}
        for term, places, counts in lists.loc[lists["term"].notna(), ["term", "places", "counts"]].itertuples(index=False):
            self.lists[term] = places, impacts(weights[term], counts, lengths[places], documents, terms)
        self.most = {term: int(impact.max()) for term, (_, impact) in self.lists.items()}

    def joint(self, a: str, b: str, keep: int) -> np.ndarray:
        """The ``keep`` largest joint impacts on documents that hold both terms, largest first."""
        impact = np.full(len(self.keys), -1, np.int64)
        places, values = self.lists[a]
        impact[places] = values
        places, values = self.lists[b]
        both = impact[places]
        found = (both + values)[both >= 0]
        return -np.sort(-(found if len(found) <= keep else np.partition(found, len(found) - keep)[-keep:]))

    def best(self, terms: Sequence[str], joint: Mapping[tuple[str, str], np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best documents for ``terms``, which come from the rarest to the most common."""
        units = in_pairs(terms)
        least, bounds = 1, []
        for unit in units:
            bound = max(self.most.get(t, 0) for t in unit)
            if unit in joint:
                bound = max(bound, int(joint[unit][0]))
                if len(joint[unit]) >= k:
                    least = max(least, int(joint[unit][k - 1]))
            bounds.append(bound)
        left = np.append(np.cumsum(bounds[::-1])[::-1], 0)
        scores = np.zeros(len(self.keys), np.int64)
        chosen = None
        for i, unit in enumerate(units):
            if chosen is None and left[i] < least:
                # No document without a score can be among the best any more.
                chosen = np.flatnonzero(scores)
            if chosen is not None:
                chosen = chosen[scores[chosen] + left[i] >= least]
            for term in unit:
                if term not in self.lists:
                    continue
                places, impact = self.lists[term]
                if chosen is None:
                    scores[places] += impact
                else:
                    at = np.minimum(np.searchsorted(places, chosen), len(places) - 1)
                    scores[chosen] += np.where(places[at] == chosen, impact[at], 0)
            known = scores if chosen is None else scores[chosen]
            if len(known) > k and left[i + 1] < known.max():
                least = max(least, int(np.partition(known, len(known) - k)[-k]))
        chosen = np.flatnonzero(scores) if chosen is None else chosen
        chosen = chosen[scores[chosen] >= least]
        # Places follow the keys, so that equal scores are taken in the order of keys.
        chosen = chosen[np.argsort(-scores[chosen], kind="stable")][:k]
        return chosen, scores[chosen]


def _blocks(queries: DataFrame, key: str, text: str) -> Iterator[dict]:
    """The terms of each query, for at most QUERY_CHARS characters of queries at a time, or one longer query."""
    block, size = {}, 0
    for query, texts in queries.groupBy(key).agg(F.collect_list(text)).toLocalIterator():
        length = sum(map(len, texts))
        if block and size + length > QUERY_CHARS:
            yield block
            block, size = {}, 0
        block[query] = {t.decode() for part in texts for t in terms_of(part.encode())}
        size += length
    if block:
        yield block


def _search_block(index: SearchIndex, block: Mapping[object, Iterable[str]], key_kind: str, k: int) -> DataFrame:
    """The best documents of every shard for each query of ``block``, by the number of the query."""
    spark = index.lists.sparkSession
    wanted = spark.createDataFrame([(t,) for t in sorted(set().union(*block.values()))], "term string")
    lists = index.lists.join(F.broadcast(wanted), "term", "left_semi")
    documents, terms = index.documents, index.terms
    weights = {r["term"]: term_weight(documents, r["n"]) for r in lists.groupBy("term").agg(F.sum(F.size("places")).alias("n")).collect()}
    ordered = [sorted((t for t in found if t in weights), key=lambda t: (-weights[t], t)) for found in block.values()]
    pairs = sorted({unit for found in ordered for unit in in_pairs(found) if len(unit) == 2})
    lists = lists.unionByName(index.lists.where("term IS NULL"))

    def intersect(rows: pd.DataFrame) -> pd.DataFrame:
        shard = _Shard(rows, weights, documents, terms)
        joint = [(rows["shard"].iloc[0], a, b, shard.joint(a, b, max(k, PAIR_DOCUMENTS))) for a, b in pairs if a in shard.lists and b in shard.lists]
        return pd.DataFrame([row for row in joint if len(row[3])], columns=["shard", "a", "b", "impacts"])

    def search(rows: pd.DataFrame, joint: pd.DataFrame) -> pd.DataFrame:
        shard = _Shard(rows, weights, documents, terms)
        known = {(a, b): impact for a, b, impact in joint[["a", "b", "impacts"]].itertuples(index=False)}
        out = []
        for number, found in enumerate(ordered):
            places, scores = shard.best(found, known, k)
            out += zip([number] * len(places), shard.keys[places], scores)
        return pd.DataFrame(out, columns=["query", "key", "score"])

    joint = written(spark, lists.groupBy("shard").applyInPandas(intersect, "shard long, a string, b string, impacts array<long>"), "search_pairs")
    return lists.groupBy("shard").cogroup(joint.groupBy("shard")).applyInPandas(search, f"query int, key {key_kind}, score long")


def search(index: SearchIndex, queries: DataFrame, key: str = "item_id", text: str = "text", k: int = BEST, name: str = "doc_id") -> DataFrame:
    """The ``k`` best documents for every query: its ``key``, ``rank`` from 1, the document's key as ``name``, and ``score``.

    Equal scores are ranked by the document's key, NULL last. Documents that hold no term of
    the query, or only terms that nearly all documents hold, score 0 and are left out. Rows that share a
    key are one query with the terms of all; a query without terms finds nothing.
    """
    spark = queries.sparkSession
    kind, document_kind = queries.schema[key].dataType.simpleString(), index.lists.schema["keys"].dataType.elementType.simpleString()
    schema = f"{key} {kind}, rank int, {name} {document_kind}, score long"
    out = spark.createDataFrame([], schema)
    if not index.terms:
        return out
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("key").asc_nulls_last())
    for block in _blocks(queries, key, text):
        if not any(block.values()):
            continue
        names = spark.createDataFrame(list(enumerate(block)), f"query int, id {kind}")
        ranked = _search_block(index, block, document_kind, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        out = out.unionByName(ranked.join(F.broadcast(names), "query").select(F.col("id").alias(key), "rank", F.col("key").alias(name), "score"))
    return out


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that come nearest to each benchmark item, to find those that quote it."""
    return search(build_index(read_raw(spark, data_dir, "documents")), read_raw(spark, data_dir, "benchmark"))
