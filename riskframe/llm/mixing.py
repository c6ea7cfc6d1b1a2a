"""Mixing sources to target weights by repeating documents.

Every source gets a target size. Its repetition rate is the target divided by
the size it has; each document is emitted floor(rate) times, plus one more copy
with a probability equal to the fraction of the rate. The draw is a hash of the
document id, so a rerun gives the same mix.

Draws over few or very uneven documents can miss a target by a wide margin.
SEEDS hash seeds are therefore tried in the one aggregation that measures them,
and each source uses the seed whose draws come nearest its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.session import written
from riskframe.sources.tables import read_raw

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
# Size of the mix relative to all input.
MIX_SHARE = 1.5
# No source, and so no document, is repeated more than this.
MAX_RATE = 2.0
# Hash seeds tried for each source.
SEEDS = 32


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(key: Column, seed: int | Column) -> Column:
    """A uniform number in [0, 1) from the key and a seed."""
    mixed = F.xxhash64(key, seed if isinstance(seed, Column) else F.lit(seed))
    return F.shiftrightunsigned(mixed, 11).cast("double") / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, source: str, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = MIX_SHARE,
                   max_rate: float = MAX_RATE) -> DataFrame:
    """Add ``target`` to a table of one row per source with its ``source_size``.

    The weights follow the sources in code-point order (NULL last), repeating.
    A target above ``max_rate`` times its source's size is cut to that, and the
    excess is shared out again by weight until no target is above its limit.
    That end state is target = min(limit, level * weight) for one common level:
    sources reach their limit in the order of limit / weight, so the level is
    found from running sums in that order.
    """
    rank = F.row_number().over(Window.orderBy(F.col(source).isNull(), source)) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    s = sizes.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * F.lit(max_rate))
    s = s.withColumn("_full_at", F.col("_limit") / F.col("_weight"))
    everything = Window.partitionBy()
    by_level = Window.orderBy("_full_at", F.col(source).isNull(), source)
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.least(F.sum("source_size").over(everything) * F.lit(share), F.sum("_limit").over(everything)) - F.coalesce(
        F.sum("_limit").over(before), F.lit(0.0))
    s = s.withColumn("_level", left / F.sum("_weight").over(onwards))
    # The first source in that order that its level does not fill sets the common level; later ones come out lower.
    level = F.max(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))).over(everything)
    return s.withColumn("target", F.least(F.col("_limit"), F.coalesce(level * F.col("_weight"), F.col("_limit")))).drop(
        "_weight", "_limit", "_full_at", "_level")


def source_rates(sized: DataFrame, key: str, size: str, source: str, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                 share: float = MIX_SHARE, max_rate: float = MAX_RATE) -> DataFrame:
    """One row per source: its size, target, repetition rate (whole part and fraction) and hash seed.

    ``sized`` is read twice, so pass a written table. Sources are summed before the
    shuffle, so one holding a third of all rows costs no more than another. The table
    of sources, one row each, is all that is sorted.
    """
    totals = sized.groupBy(source).agg(F.sum(size).alias("source_size"))
    rates = source_targets(totals, source, weights, share, max_rate)
    rates = rates.withColumn("_rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    rates = rates.withColumn("_whole", F.floor("_rate")).withColumn("_part", F.col("_rate") - F.col("_whole"))
    rates = rates.select(F.col(source).alias("_source"), "source_size", "target", "_whole", "_part")
    tried = [F.sum(F.when(_draw(F.col(key), i) < F.col("_part"), F.col(size)).otherwise(0)).alias(f"_extra{i}") for i in range(SEEDS)]
    drawn = sized.join(rates, F.col(source).eqNullSafe(F.col("_source"))).groupBy(*rates.columns).agg(*tried)
    missed = [F.struct(F.abs(F.col("_whole") * F.col("source_size") + F.col(f"_extra{i}") - F.col("target")).alias("by"),
                       F.lit(i).alias("seed")) for i in range(SEEDS)]
    return drawn.select(*rates.columns, F.array_min(F.array(*missed))["seed"].alias("_seed"))


def with_copies(docs: DataFrame, rates: DataFrame, key: str, size: str, source: str) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the number of times that each row enters the mix.

    Rows of size 0 take no part. Rows that repeat a key draw alike; so do all rows with a NULL key.
    """
    drawn = (_draw(F.col(key), F.col("_seed")) < F.col("_part")).cast("long")
    copies = F.when(F.col(size) > 0, F.col("_whole") + drawn).otherwise(0).cast("long")
    joined = docs.join(rates, F.col(source).eqNullSafe(F.col("_source")))
    return joined.select(*[docs[c] for c in docs.columns], "source_size", "target", copies.alias("copies"))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as its source's rate asks for.

    All columns are kept, whatever their names. Texts stay where they are read; only sizes are
    gathered. NULL, empty and blank texts have no size and are left out. Rows that repeat a
    key are drawn alike, each as often as the others. An empty table gives an empty result.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("id"), F.col(source).alias("origin"), word_count(F.col(text)).alias("size"))
    rates = source_rates(written(docs.sparkSession, rows.drop("row"), "mix_sizes"), "id", "size", "origin")
    planned = with_copies(rows, rates, "id", "size", "origin").where("copies > 0")
    return planned.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document contributes to a mix of all sources at 1.5 times the corpus size."""
    docs = read_raw(spark, data_dir, "documents")
    sized = written(spark, docs.select("doc_id", word_count(F.col("text")).alias("size"), "source"), "source_mix")
    planned = with_copies(sized, source_rates(sized, "doc_id", "size", "source"), "doc_id", "size", "source")
    return planned.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
