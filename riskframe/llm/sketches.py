"""Document fingerprints: bottom-k sketches of word shingles.

A sketch is the sorted array of the k smallest 64-bit hashes of a text's
shingles of five words. Sketches of parts merge into the sketch of the whole,
and two sketches estimate resemblance (intersection over union), containment
and the number of distinct shingles. A sketch with fewer than k hashes holds
all of them, so its estimates are exact.

Everything is built-in SQL functions; a text never leaves its row.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.sources.tables import read_raw

# Hashes kept per text: a resemblance is off by at most 0.045 in one standard error.
SKETCH_SIZE = 128
SHINGLE_WORDS = 5
# Neighbouring rows are brought together in groups of about this many rows, or more where that would make too many groups.
GROUP_ROWS = 1000
MOST_GROUPS = 100_000

_HASH_RANGE = 2.0**64


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """One hash per run of ``width`` words (repeats included); a shorter text is one shingle, a text without words none."""

    def runs(h: Column) -> Column:
        return F.when(F.size(h) == 0, F.array().cast("array<bigint>")).when(
            F.size(h) < width, F.array(F.xxhash64(h, F.lit("short")))).otherwise(
            F.transform(F.sequence(F.lit(0), F.size(h) - width), lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(width)])))

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    return _let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def sketch(text: Column, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS) -> Column:
    """The bottom-k sketch of a text; NULL counts as empty."""
    return F.slice(F.sort_array(F.array_distinct(shingle_hashes(text, width))), 1, k)


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_sketches(df: DataFrame, by: list[str], column: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One merged sketch per group of rows.

    Only the k smallest hashes of each group pass the shuffle from any task, so a group
    may hold any share of the rows. Rows with a NULL or empty sketch add nothing; a
    group of such rows alone has no row in the result.
    """
    smallest = Window.partitionBy(*by).orderBy("_h")
    hashes = df.select(*by, F.explode(column).alias("_h")).groupBy(*by, "_h").agg(F.lit(1).alias("_one"))
    kept = hashes.withColumn("_r", F.row_number().over(smallest)).where(F.col("_r") <= k)
    return kept.groupBy(*by).agg(F.sort_array(F.collect_list("_h")).alias(column))


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated shingle intersection over union; 1 for two empty texts."""
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(
        _let(merged(a, b, k), lambda u: F.size(F.array_intersect(F.array_intersect(u, a), b)) / F.size(u)))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles: the count, or from how low the k-th hash lies."""
    reach = (F.element_at(a, -1).cast("double") + F.lit(_HASH_RANGE / 2) + 1.0) / F.lit(_HASH_RANGE)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise(F.lit(float(k - 1)) / reach)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that are also in ``b``; 1 if ``a`` is empty."""
    both = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """The hashes of a sketch in hex, space-separated."""
    return F.array_join(F.transform(a, lambda h: F.hex(h)), " ")


def with_next(df: DataFrame, key: str, columns: list[str], group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller key; the smallest key is followed by the largest.

    Keys are cut at their quantiles into ranges of about ``group_rows`` rows, each sorted on its own. The
    first row of a range is also handed to the range before it. Only that table, one small
    row for each of at most MOST_GROUPS ranges, is sorted as a whole and broadcast. Rows with a NULL key have no next
    row; among rows that repeat a key the order follows ``columns``.
    """
    keys = df.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull())
    n = keys.count()
    if not n:
        return df.select("*", *[F.lit(None).cast(df.schema[c].dataType).alias(f"next_{c}") for c in columns])
    groups = min(MOST_GROUPS, -(-n // group_rows))
    cuts = keys.select(F.col("_k").cast("double")).approxQuantile("_k", [i / groups for i in range(1, groups)], 1 / (4 * groups)) if groups > 1 else []
    splits = [-math.inf, *(sorted(set(cuts)) or [0.0]), math.inf]
    in_areas = lambda rows, column: Bucketizer(splits=splits, inputCol=column, outputCol="_area", handleInvalid="keep").transform(rows)
    firsts = in_areas(keys, "_k").groupBy("_area").agg(F.max("_k").alias("_first"))
    up = Window.orderBy("_area")
    lowest = F.min("_area").over(Window.partitionBy())
    handed = firsts.select("_first", F.coalesce(F.lead("_area").over(up), lowest).alias("_area"))
    own = in_areas(df, key).withColumn("_guest", F.lit(False))
    guests = df.join(F.broadcast(handed), F.col(key) == F.col("_first")).drop("_first").withColumn("_guest", F.lit(True))
    order = Window.partitionBy("_area").orderBy("_guest", F.col(key).desc(), *columns)
    following = [F.when(F.col(key).isNotNull(), F.lead(c).over(order)).alias(f"next_{c}") for c in columns]
    return own.unionByName(guests).select("*", *following).where(~F.col("_guest")).drop("_area", "_guest")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, with their likeness.

    The edited text replaces the second half of a document by as much of the beginning of
    the next document, in descending order of ids. The likeness to the edited text and to
    the next document shows how the fingerprint reacts to small and to complete changes.
    """
    docs = read_raw(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs.withColumn("sketch", sketch(F.col("text"))), "doc_id", ["text", "sketch"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    pairs = pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "sketch", "next_sketch")
    pairs = pairs.select("*", sketch(F.col("edited")).alias("edited_sketch"))
    a, e, n = F.col("sketch"), F.col("edited_sketch"), F.coalesce("next_sketch", F.array().cast("array<bigint>"))
    return pairs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(a).alias("fingerprint"),
        as_text(e).alias("edited_fingerprint"),
        resemblance(a, e).alias("near_edited"),
        resemblance(a, n).alias("near_next"),
        distinct_shingles(a).alias("distinct_shingles"),
        containment(a, e).alias("contained_in_edited"),
    )
