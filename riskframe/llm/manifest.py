"""A Merkle manifest of a dataset: one root digest that commits to every row.

Rows are hashed to leaves. Within each group (such as a source) the leaves are sorted, and
every ``FANOUT`` consecutive nodes are hashed to one until a single node is left; the
groups' nodes are then hashed together in the same way, up to one root.

The tree is kept as a table from each digest to the digests of its children, so equal parts
of a dataset are stored once, wherever they occur. To prove that a row belongs to the
dataset, its place is followed down from the root: at each node the digit of its rank tells
which child to go to, and the other children are collected. Reversed, these are what is
needed to recompute the root from the leaf alone. Requests for rows that lie together share
their way down, so only the last step handles single rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import written

FANOUT = 16
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of the values of a row, each with its length in UTF-8 so that no two rows read alike; NULL is ``-``."""
    texts = [f.cast("string") for f in fields]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


@dataclass(frozen=True)
class Manifest:
    """The tree of a dataset and the places of its rows.

    ``leaves``: ``row`` (key, group and kept columns of a row), ``leaf``, ``tree`` (number of its group) and ``rank`` in it.
    ``nodes``: ``digest`` and ``children`` of every inner node.
    ``trees``: one row per group with ``tree``, ``subroot`` and ``height``.
    An empty dataset has the root None and the height 0. ``fanout``: children of a full node.
    """

    leaves: DataFrame
    nodes: DataFrame
    trees: DataFrame
    root: str | None
    height: int
    fanout: int


def _counted(rows: DataFrame, order: Sequence[Column], name: str, job: str) -> DataFrame:
    """``rows`` sorted, with their place in the whole table as ``name``, written to shared storage.

    Each part of the sorted table counts its own rows; the sizes of the parts before it,
    one number per part, are added when the table is read.
    """
    place = F.monotonically_increasing_id()
    ordered = written(rows.sparkSession, rows.orderBy(*order).withColumn("_part", F.shiftright(place, 33)).withColumn(
        "_in_part", place.bitwiseAND(F.lit((1 << 33) - 1))), job)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return ordered.join(F.broadcast(parts), "_part").withColumn(name, F.col("_before") + F.col("_in_part")).drop("_part", "_in_part", "_before")


def _grown(nodes: DataFrame, largest: int, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels of inner nodes above ``nodes`` (tree, n, rank, digest), and the tree, subroot and height of each tree.

    ``n`` is the number of leaves of the tree, at most ``largest``. Each level is written
    before the next one reads it; it has a ``fanout``-th of the rows.
    """
    tops = lambda level, height: level.where(F.col("n") <= fanout**height).select("tree", F.col("digest").alias("subroot"), F.lit(height).alias("height"))
    levels, done = [], tops(nodes, 0)
    while fanout ** len(levels) < largest:
        runs = nodes.where(F.col("n") > fanout ** len(levels)).groupBy("tree", "n", F.floor(F.col("rank") / fanout).alias("rank")).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "digest"))), lambda child: child["digest"]).alias("children"))
        nodes = written(nodes.sparkSession, runs.withColumn("digest", digest(F.array_join("children", ""))), "manifest_level")
        levels.append(nodes.select("digest", "children"))
        done = done.unionByName(tops(nodes, len(levels)))
    return levels, done


def build(docs: DataFrame, key: str = "doc_id", group: str = "source", fields: Sequence[str] = DOCUMENT_FIELDS,
          keep: Sequence[str] = (), fanout: int = FANOUT) -> Manifest:
    """The manifest of ``docs``: leaves are digests of ``fields``, sorted by ``key`` within each ``group``.

    The columns ``keep`` are carried along with the leaves. NULL groups come first and form
    one group, as NULL keys come first in theirs. Rows that repeat a key are sorted by
    their digest; fully repeated rows are leaves of their own. Other columns of ``docs`` may
    have any name. Texts are read once and only digests are sorted, so neither long texts
    nor a large group gather in one task.
    """
    spark = docs.sparkSession
    row = F.struct(F.col(key).alias("key"), F.col(group).alias("group"), *keep)
    hashed = written(spark, docs.select(row.alias("row"), leaf_digest(*[F.col(f) for f in fields]).alias("leaf")), "manifest_leaves")
    by_group = F.col("row.group").asc_nulls_first()
    placed = _counted(hashed, [by_group, F.col("row.key").asc_nulls_first(), F.col("leaf")], "place", "manifest_order")
    groups = placed.groupBy("row.group").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    groups = written(spark, _counted(groups, [F.col("group").asc_nulls_first()], "tree", "manifest_groups"), "manifest_groups")
    leaves = placed.join(groups, F.col("row.group").eqNullSafe(F.col("group"))).select(
        "row", "leaf", "tree", (F.col("place") - F.col("first")).alias("rank"), "n")
    largest, count = groups.agg(F.coalesce(F.max("n"), F.lit(0)), F.count(F.lit(1))).first()
    levels, trees = _grown(leaves.select("tree", "n", "rank", F.col("leaf").alias("digest")), largest, fanout)
    trees = written(spark, trees, "manifest_trees")
    upper, top = _grown(trees.select(F.lit(0).alias("tree"), F.lit(count).alias("n"), F.col("tree").alias("rank"), F.col("subroot").alias("digest")),
                        count, fanout)
    nodes = reduce(DataFrame.unionByName, levels + upper, spark.createDataFrame([], "digest string, children array<string>"))
    # Equal parts of the dataset have one digest and are kept once.
    nodes = written(spark, nodes.groupBy("digest").agg(F.first("children").alias("children")), "manifest_nodes")
    root = top.first()
    return Manifest(leaves.drop("n"), nodes, trees, root and root["subroot"], len(upper), fanout)


def _further(digit: Column) -> Column:
    """``way`` with one more step: the digests before and after the child at ``digit``, each run joined."""
    before, after = F.slice("children", 1, digit), F.slice("children", digit + 2, F.size("children"))
    return F.concat("way", F.array(F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))))


def _descend(at: DataFrame, nodes: DataFrame, fanout: int) -> DataFrame:
    """From the nodes ``at`` (rank, digest, way) to every child of theirs."""
    others = [c for c in at.columns if c not in ("rank", "digest", "way")]
    below = at.join(nodes, "digest").select(*others, "rank", "way", "children", F.posexplode("children").alias("digit", "child"))
    return below.select(*others, (F.col("rank") * fanout + F.col("digit")).alias("rank"), F.col("child").alias("digest"), _further(F.col("digit")).alias("way"))


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Add ``subroot`` and ``proof`` to ``requests``, which are rows of ``manifest.leaves``.

    A proof lists, from the leaf to the root, the digests ``before`` and ``after`` the node on
    the way at each level, joined in their order. Requests for no rows get no rows.
    """
    spark, fanout = requests.sparkSession, manifest.fanout
    wanted = written(spark, requests.select("tree", F.floor(F.col("rank") / fanout).alias("rank")).distinct(), "manifest_requests")
    at = spark.createDataFrame([(0, manifest.root, [])], "rank long, digest string, way array<struct<before: string, after: string>>")
    for _ in range(manifest.height):
        at = _descend(at, manifest.nodes, fanout)
    entries = manifest.trees.join(at.select(F.col("rank").alias("tree"), "way"), "tree").join(wanted.select("tree").distinct(), "tree", "left_semi")
    entries = entries.select("tree", "height", "subroot", F.lit(0).cast("long").alias("rank"), F.col("subroot").alias("digest"), "way")
    highest = manifest.trees.agg(F.coalesce(F.max("height"), F.lit(0))).first()[0]
    at = entries.where(F.col("height") == highest)
    for height in range(highest - 1, 0, -1):
        # Only nodes with requested rows below them are followed further.
        needed = wanted.select("tree", F.floor(F.col("rank") / fanout ** (height - 1)).alias("rank")).distinct()
        at = _descend(at, manifest.nodes, fanout).join(needed, ["tree", "rank"], "left_semi").select(*entries.columns).unionByName(
            entries.where(F.col("height") == height))
    # The nodes reached are parents of the requested rows, but the only row of a group is its own subroot.
    parents = at.where("height > 0").join(manifest.nodes, "digest").select("tree", "rank", "subroot", "way", "children")
    parents = parents.unionByName(entries.where("height = 0").select("tree", "rank", "subroot", "way"), allowMissingColumns=True)
    asked = requests.withColumn("_run", F.floor(F.col("rank") / fanout))
    met = asked.join(parents.withColumnsRenamed({"tree": "_tree", "rank": "_parent"}), (F.col("tree") == F.col("_tree")) & (F.col("_run") == F.col("_parent")))
    way = F.when(F.col("children").isNull(), F.col("way")).otherwise(_further((F.col("rank") % fanout).cast("int")))
    return met.select(*requests.columns, "subroot", F.reverse(way).alias("proof"))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; equal to the manifest's root only if the row is the one that was hashed."""
    return F.aggregate(proof, leaf, lambda node, step: digest(F.concat(step["before"], node, step["after"])))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, from the leaf to the root."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))
