"""Exact duplicates through an extendible-hash index on shared files.

A directory over the leading bits of a 64-bit text hash points at buckets. A bucket
with too many hashes is split on its next bit, and the directory doubles where it has
no slot for that bit yet. Texts travel to the task that owns their bucket, a range of
hashes. It compares their bytes, so equal texts become one entry, and different texts
with one hash are chained. Every document then finds its bucket through the directory
and its entry in the chain.

Copies of common texts are combined before they travel, and their entries are looked up
through a broadcast, so no task receives the whole of a large group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import written
from riskframe.sources.tables import read_raw

# Hashes that a bucket may hold before it is split. The directory has a few slots per bucket and is broadcast.
BUCKET_ENTRIES = 400_000
# A text is common if its hash has this share of all documents; there can be 100,000 such hashes.
COMMON_SHARE = 0.00001


def text_hash(text: Column) -> Column:
    return F.xxhash64(text)


def leading_bits(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit hash, as the slot of a directory."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def split_buckets(counts: dict[int, int], depth: int, capacity: int) -> list[tuple[int, int]]:
    """The bucket of every directory slot, from the number of entries in each slot at full ``depth``.

    Starts with one bucket and splits every overfull one on its next bit, as an
    extendible hash table does while it grows. Returns (slot, bucket) pairs at
    full depth; a bucket is named by the first slot that it covers.
    """
    slots = []
    waiting = [(0, 0)]
    while waiting:
        prefix, bits = waiting.pop()
        first, width = prefix << (depth - bits), 1 << (depth - bits)
        held = sum(counts.get(i, 0) for i in range(first, first + width))
        if held > capacity and bits < depth:
            waiting += [(prefix * 2, bits + 1), (prefix * 2 + 1, bits + 1)]
        else:
            slots += [(i, first) for i in range(first, first + width)]
    return slots


def build_directory(hashes: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """The directory (slot, bucket) over distinct hashes, and its depth.

    It doubles until no slot is overfull. As hashes are spread evenly, that takes a few slots
    for every ``capacity`` hashes. Buckets are also kept small enough to give every task several.
    """
    spark = hashes.sparkSession
    n = hashes.count()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    capacity = min(capacity, max(1000, n // (4 * tasks)))
    depth = math.ceil(math.log2(max(1, n / capacity)))
    while True:
        counts = {r[0]: r[1] for r in hashes.groupBy(leading_bits(F.col("hash"), depth).alias("slot")).count().collect()}
        if max(counts.values(), default=0) <= capacity:
            return spark.createDataFrame(split_buckets(counts, depth, capacity), "slot long, bucket long"), depth
        depth += 1


def in_buckets(rows: DataFrame, directory: DataFrame, depth: int) -> DataFrame:
    """Add the ``bucket`` that the directory names for each ``hash``."""
    return rows.withColumn("slot", leading_bits(F.col("hash"), depth)).join(F.broadcast(directory), "slot").drop("slot")


def build_index(texts: DataFrame, common: DataFrame, directory: DataFrame, depth: int) -> DataFrame:
    """The index of distinct texts, written to shared storage by the owners of its buckets.

    ``texts`` has ``key``, ``hash`` and ``body``; ``common`` lists the hashes whose copies are combined
    before they travel. Returns one row per hash: ``bucket``, ``hash`` and ``chain``, an array with
    ``digest`` (SHA-256 in hex), ``keep_id`` (largest key) and ``group_size`` of each text with this hash.
    """
    few = F.broadcast(common)
    combined = texts.join(few, "hash", "left_semi").groupBy("hash", "body").agg(F.max("key").alias("key"), F.count(F.lit(1)).alias("copies"))
    single = texts.join(few, "hash", "left_anti").select("hash", "body", "key", F.lit(1).cast("long").alias("copies"))
    owned = in_buckets(combined.unionByName(single), directory, depth).repartition("bucket")
    # Both groupings happen within the owner's task, as its rows are already together.
    entries = owned.groupBy("bucket", "hash", "body").agg(F.max("key").alias("keep_id"), F.sum("copies").alias("group_size"))
    entry = F.struct(F.sha2("body", 256).alias("digest"), "keep_id", "group_size")
    chains = entries.select("bucket", "hash", entry.alias("entry")).groupBy("bucket", "hash").agg(F.sort_array(F.collect_list("entry")).alias("chain"))
    return written(texts.sparkSession, chains, "text_index")


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """The group of identical texts that each document belongs to.

    Returns one row per row of ``docs``: ``key``, ``keep_id`` (the largest key of the
    group), ``group_size``, ``kept`` and ``text_sha256``. NULL texts count as empty and
    form one group. A NULL key takes part with its text, but is kept only if the whole
    group has none; rows that repeat the kept key are all marked as kept. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(key).alias("key"), text_hash(body).alias("hash"), body.alias("body"))
    wanted = written(spark, texts.select("key", "hash", F.sha2("body", 256).alias("digest")), "text_keys")
    hashes = written(spark, wanted.groupBy("hash").agg(F.count(F.lit(1)).alias("n")), "text_hashes")
    common = hashes.where(F.col("n") >= max(2.0, wanted.count() * COMMON_SHARE)).select("hash")
    directory, depth = build_directory(hashes, capacity)
    index = build_index(texts, common, directory, depth)
    few = F.broadcast(common)
    found = wanted.join(F.broadcast(index.join(few, "hash", "left_semi").drop("bucket")), "hash").unionByName(
        in_buckets(wanted.join(few, "hash", "left_anti"), directory, depth).join(index, ["bucket", "hash"]).drop("bucket"))
    entry = F.filter("chain", lambda e: e["digest"] == F.col("digest"))[0]
    rows = found.select("key", "digest", entry.alias("entry"))
    return rows.select(F.col("key").alias(key), "entry.keep_id", "entry.group_size", F.col("key").eqNullSafe(F.col("entry.keep_id")).alias("kept"),
                       F.col("digest").alias("text_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of identical texts it belongs to and whether it is the one that stays."""
    return duplicate_groups(read_raw(spark, data_dir, "documents"))
