"""Secrets in texts, judged by how many owners and repositories share them.

Candidates are found by pattern, in whole texts:

* ``assign``: a value given to a name such as password, token or api_key;
* ``access``: an access key id;
* ``hex``: a long run of hexadecimal digits;
* ``bare``: a long token mixing upper case, lower case and digits, without a name.

The values are hashed and counted over the whole corpus by distinct repository
and owner. A value that many owners share is an example copied from a manual; a
value that only one owner has looks live. A document copied by other owners does
not make its secrets examples, so all copies of a text count for one owner. The
first three kinds are always reported; a bare token is reported only when it looks
live.

Values are compared by hash and never leave the scan in clear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.rows import numbered
from riskframe.session import written
from riskframe.sources.tables import read_raw

# Kind, pattern, group that holds the value, fewest characters of the value.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
# Any run of at least 24 digits is a whole maximal run, so the length can stand in the pattern.
HEX = r"[0-9a-f]{24,}"
BARE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
KINDS = [("assign", ASSIGN, 2, 6), ("access", ACCESS, 0, 20), ("hex", HEX, 0, 24), ("bare", BARE, 0, 20)]
BASE_KINDS = ("assign", "access", "hex")

# A value held by more owners than this is taken for a copied example.
MOST_OWNERS = 1


def _matches(text: Column, kind: int) -> Column:
    """All matches of one kind: length of the text before each (from the match before it), length, value."""
    name, pattern, group, _ = KINDS[kind]
    p = F.lit(pattern)
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g))
    whole = F.transform(F.regexp_extract_all(text, p, F.lit(0)), lambda m: F.length(m))
    values = F.regexp_extract_all(text, p, F.lit(group))
    found = F.transform(
        F.arrays_zip(gaps.alias("gap"), whole.alias("length"), values.alias("value")),
        lambda z: F.struct(F.lit(kind).alias("kind"), z["gap"].alias("gap"), z["length"].alias("length"), z["value"].alias("value")))
    # The text after the last match has no match of its own.
    found = F.filter(found, lambda z: z["length"].isNotNull())
    return F.when(text.rlike(pattern), F.transform(found, lambda z, i: F.struct(i.alias("nth"), z.alias("match"))))


def candidate_spans(docs: DataFrame, key: str, text: str, repository: str, owner: str) -> DataFrame:
    """One row per candidate: key, repository, owner, text hash, kind, start and end (code points, end exclusive), value hash.

    Matches of one kind never overlap. Their places follow from the lengths between them,
    summed within the document.
    """
    keep = [F.col(key).alias("key"), F.col(repository).alias("repository"), F.col(owner).alias("owner"), F.sha2(F.col(text), 256).alias("text")]
    found = None
    for kind in range(len(KINDS)):
        one = F.coalesce(_matches(F.col(text), kind), F.array())
        found = one if found is None else F.concat(found, one)
    # A row number keeps the matches of rows that repeat a key apart.
    rows = docs.select(*keep, found.alias("found")).where(F.size("found") > 0).withColumn("row", F.monotonically_increasing_id())
    rows = rows.select("key", "repository", "owner", "text", "row", F.explode("found").alias("f")).select(
        "key", "repository", "owner", "text", "row", "f.nth", "f.match.*")
    so_far = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    rows = rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
    least = F.element_at(F.array(*[F.lit(k[3]) for k in KINDS]), F.col("kind") + 1)
    mixed = F.col("value").rlike("[a-z]") & F.col("value").rlike("[A-Z]") & F.col("value").rlike("[0-9]")
    rows = rows.where((F.length("value") >= least) & ((F.col("kind") < len(BASE_KINDS)) | mixed))
    return rows.select("key", "row", "repository", "owner", "text", "kind", "start", "end", F.sha2("value", 256).alias("value"))


def ownership(spans: DataFrame) -> DataFrame:
    """Number of distinct repositories and owners of every value.

    All copies of a text count for one of the owners that hold it: the one with the most
    texts that contain the value. So a value has one owner exactly if somebody holds all
    texts that contain it.

    Each value is first reduced to one row per repository, so one that fills a third of
    the corpus is counted in parts. A NULL owner or repository is one of its own.
    """
    pairs = spans.groupBy("value", "owner", "repository").agg(F.lit(1).alias("_one"))
    repositories = pairs.groupBy("value").agg(F.count(F.lit(1)).alias("repositories"))
    held = spans.groupBy("value", "owner", "text").agg(F.lit(1).alias("_one"))
    sizes = held.groupBy(F.col("value").alias("_value"), F.col("owner").alias("_owner")).agg(F.count(F.lit(1)).alias("_texts"))
    sized = held.join(sizes, (F.col("value") == F.col("_value")) & F.col("owner").eqNullSafe(F.col("_owner")))
    credited = sized.groupBy("value", "text").agg(F.max(F.struct("_texts", "owner")).alias("_most"))
    owners = credited.groupBy("value", "_most.owner").agg(F.lit(1).alias("_one")).groupBy("value").agg(F.count(F.lit(1)).alias("owners"))
    return repositories.join(owners, "value")


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", repository: str = "doc_id", owner: str = "source",
         most_owners: int = MOST_OWNERS) -> DataFrame:
    """Every reported span with its verdict: key, kind, start, end, value hash, repositories, owners, ``live``.

    Documents with a NULL or empty text, and empty tables, have no spans. A bare token is
    left out if it overlaps a span of another kind or is shared by several owners.
    """
    spans = written(docs.sparkSession, candidate_spans(docs, key, text, repository, owner), "secret_candidates")
    judged = spans.join(ownership(spans), "value").withColumn("live", F.col("owners") <= most_owners)
    # Furthest end of a named span that starts no later, and first start of one that starts no earlier.
    base = F.col("kind") < len(BASE_KINDS)
    by_start = Window.partitionBy("row").orderBy("start")
    reached = F.max(F.when(base, F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ahead = F.min(F.when(base, F.col("start"))).over(by_start.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    alone = F.coalesce(reached <= F.col("start"), F.lit(True)) & F.coalesce(ahead >= F.col("end"), F.lit(True))
    judged = judged.withColumn("_alone", alone).where(base | (F.col("_alone") & F.col("live")))
    names = F.element_at(F.array(*[F.lit(k[0]) for k in KINDS]), F.col("kind") + 1)
    return judged.select("key", F.col("kind").alias("kind_no"), names.alias("kind"), "start", "end", "value", "repositories", "owners", "live")


def secrets_by_document(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs``: counts per kind, places, and how many look live or like copied examples.

    A document's source is its owner, and each document is a repository of that owner. Rows
    that repeat a doc_id, or have none, are documents of their own.
    """
    docs = numbered(docs.select("doc_id", "text", "source"), "doc_id", "row")
    spans = scan(docs, key="row", repository="row")
    place = F.concat_ws(":", "kind", "start", "end")
    listed = lambda wanted: F.transform(F.array_sort(F.collect_list(F.when(wanted, F.struct("start", "kind_no", place.alias("place"))))), lambda s: s["place"])
    base = F.col("kind_no") < len(BASE_KINDS)
    counts = [F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in BASE_KINDS]
    per_doc = spans.groupBy("key").agg(*counts, listed(base).alias("base"), listed(F.lit(True)).alias("all"),
                                       F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_copied"))
    joined = docs.select("doc_id", "row").join(per_doc, F.col("row") == F.col("key"), "left")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    text = lambda c: F.coalesce(F.array_join(c, ","), F.lit(""))
    return joined.select("doc_id", *[number(f"n_{k}") for k in BASE_KINDS], F.sha2(text("base"), 256).alias("base_sha256"),
                         text("all").alias("spans"), number("n_live"), number("n_copied"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document of the documents table."""
    return secrets_by_document(read_raw(spark, data_dir, "documents"))
