"""Column profiles, missing-value reports and distributions.

Per-column statistics are computed in one wide aggregation (one scan, partial
aggregation before the shuffle) and then turned into one row per column.
Per-value work (distinct values, samples, quantiles) goes through a long
(column_name, value) form so that it is grouped and shuffled by Spark rather
than looped over on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import is_float, is_missing, missing_sql, one_row_to_long, quoted, stack_columns
from riskframe.operators.quantiles import exact_quantiles_with_empty

# Hash buckets used to rank distinct values in parallel before a final top-k.
TOPK_BUCKETS = 64


def _names_df(df: DataFrame, names: Sequence[str], name_col: str = "column_name") -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], f"{name_col} string, _pos int")


def column_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows, non-null count (NaN counts as missing), min and max as text.

    One pass over ``df``. Used to decide which columns are degenerate or sparse.
    """
    columns = list(columns or df.columns)
    aggs = ["count(1) AS __rows"]
    for c in columns:
        v = f"CASE WHEN NOT {missing_sql(df, c)} THEN {quoted(c)} END"
        aggs += [
            f"count({v}) AS {quoted(c + '__non_null')}",
            f"CAST(min({v}) AS STRING) AS {quoted(c + '__min')}",
            f"CAST(max({v}) AS STRING) AS {quoted(c + '__max')}",
        ]
    row = df.selectExpr(*aggs)
    long = one_row_to_long(row, columns, ["non_null", "min", "max"])
    return long.crossJoin(row.select(F.col("__rows").alias("rows")))


def degenerate_columns(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Which columns carry no information.

    reason is 'all_null' when a column has no non-null value, 'constant' when it
    has no null and a single distinct value, NULL otherwise; kept is true exactly
    when reason is NULL. One value plus some NULLs is kept.
    """
    columns = [c for c in df.columns if c not in set(exclude)]
    s = column_summary(df, columns)
    reason = (
        F.when(F.col("non_null") == 0, F.lit("all_null"))
        .when((F.col("non_null") == F.col("rows")) & (F.col("min") == F.col("max")), F.lit("constant"))
    )
    return s.select("column_name", reason.isNull().alias("kept"), reason.alias("reason"))


def missing_percentages(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: missing count (NULL or NaN) and 100 * missing / rows, in one pass."""
    columns = list(columns or df.columns)
    aggs = [a for c in columns for a in (f"count_if({missing_sql(df, c)}) AS {quoted(c + '__missing')}", f"count(1) AS {quoted(c + '__rows')}")]
    long = one_row_to_long(df.selectExpr(*aggs), columns, ["missing", "rows"])
    pct = F.when(F.col("rows") > 0, F.col("missing") * 100.0 / F.col("rows"))
    return long.select("column_name", "missing", pct.alias("missing_pct"))


def sparse_columns(df: DataFrame, threshold: float = 50.0, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep columns whose missing percentage is strictly below ``threshold``; infinities count as present."""
    m = missing_percentages(df, columns)
    return m.select("column_name", "missing_pct", (F.col("missing_pct") < F.lit(threshold)).alias("kept"))


def numeric_profile(df: DataFrame, columns: Sequence[str], accuracy: int = 100_000) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max per numeric column."""
    columns = list(columns)
    aggs = []
    for c in columns:
        v = f"CAST({quoted(c)} AS DOUBLE)"
        aggs += [f"{fn}({v}) AS {quoted(c + '__' + name)}" for fn, name in
                 [("count", "count"), ("avg", "mean"), ("stddev_samp", "std"), ("min", "min"), ("max", "max")]]
    moments = one_row_to_long(df.selectExpr(*aggs), columns, ["count", "mean", "std", "min", "max"])
    long = stack_columns(df, [], columns, "column_name", "value", "double")
    q = exact_quantiles_with_empty(long, _names_df(df, columns), "column_name", "value", [0.25, 0.5, 0.75], accuracy)
    out = moments.join(q.select("column_name", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75")), "column_name")
    return out.select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct non-null values and non-null count per column; text compared exactly, 0.0 and -0.0 as one value."""
    columns = list(columns or df.columns)
    df = df.select(*[(F.col(c) + F.lit(0.0).cast(df.schema[c].dataType)).alias(c) if is_float(df, c) else F.col(c) for c in columns])
    long = stack_columns(df, [], columns, "column_name", "value", "string").filter(F.col("value").isNotNull())
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    counts = per_value.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.sum("c").alias("non_null")
    )
    out = _names_df(df, columns).join(counts, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
    )


def duplicate_count(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, and rows that repeat an earlier row in every column (NULL equals NULL, NaN equals NaN)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
    return groups.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def first_values(df: DataFrame, columns: Sequence[str], order_key: str, k: int = 5) -> DataFrame:
    """Up to ``k`` distinct values per column (NULL is a value), ordered by the smallest key holding them."""
    long = stack_columns(df, [order_key], columns, "column_name", "value", "string")
    firsts = long.groupBy("column_name", "value").agg(F.min(order_key).alias("first_key"))
    order = [F.col("first_key"), F.col("value").asc_nulls_last()]
    # Top k in two steps: within (column, hash bucket of the value) first, so a
    # column with very many distinct values is ranked by many tasks, then
    # across the at most TOPK_BUCKETS * k survivors of each column.
    bucket = F.pmod(F.xxhash64("value"), F.lit(TOPK_BUCKETS))
    local = firsts.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("column_name", "_b").orderBy(*order))
    )
    survivors = local.filter(F.col("_r") <= k)
    ranked = survivors.withColumn("position", F.row_number().over(Window.partitionBy("column_name").orderBy(*order)))
    return ranked.filter(F.col("position") <= k).select("column_name", F.col("position").cast("int"), "value")


def missing_patterns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Row count per exact combination of missing columns, names joined by ',' in column order."""
    columns = list(columns or df.columns)
    flags = [is_missing(F.col(c), is_float(df, c)) for c in columns]
    pattern = F.concat_ws(",", *[F.when(f, F.lit(c)) for f, c in zip(flags, columns)])
    n_missing = sum((f.cast("int") for f in flags), F.lit(0))
    return (
        df.select(pattern.alias("pattern"), n_missing.alias("n_missing"))
        .groupBy("pattern", "n_missing")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("pattern", F.col("n_missing").cast("int"), "rows")
    )


def quartiles_of(df: DataFrame, value_col: str) -> DataFrame:
    """columns, q25, q50, q75 and max of a small per-column table (one value per column)."""
    v = F.col(value_col)
    return df.agg(
        F.count(v).alias("columns"),
        F.percentile(v, 0.25).alias("q25"),
        F.percentile(v, 0.5).alias("q50"),
        F.percentile(v, 0.75).alias("q75"),
        F.max(v).alias("max"),
    )


def label_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per non-null label value and their share of the labelled rows."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_total"))
    out = counts.crossJoin(F.broadcast(total))
    return out.select(label, "rows", (F.col("rows") / F.col("_total")).alias("share"))


def equal_width_histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins between min and max; the last bin is closed.

    Bin b covers [lo + b*w, lo + (b+1)*w). The bin index computed by division is
    corrected against the edges themselves, so values on an edge land where the
    definition puts them. Empty bins are output with 0 rows.
    """
    spark = df.sparkSession
    x = df.select(F.col(value).cast("double").alias("x")).filter(F.col("x").isNotNull())
    stats = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    xs = x.crossJoin(F.broadcast(stats))
    guess = F.when(F.col("w") > 0, F.floor((F.col("x") - F.col("lo")) / F.col("w"))).otherwise(F.lit(0))
    xs = xs.withColumn("b", guess.cast("int"))
    lower = F.col("lo") + F.col("b") * F.col("w")
    upper = F.col("lo") + (F.col("b") + 1) * F.col("w")
    xs = xs.withColumn("b", F.when(F.col("w") == 0, F.lit(0)).when(F.col("x") < lower, F.col("b") - 1).when(F.col("x") >= upper, F.col("b") + 1).otherwise(F.col("b")))
    xs = xs.withColumn("b", F.least(F.greatest(F.col("b"), F.lit(0)), F.lit(bins - 1)))
    counts = xs.groupBy("b").agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(stats))
    out = grid.join(counts, grid.bin == counts.b, "left")
    return out.select(
        "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    ).orderBy("bin")


def gaussian_density(df: DataFrame, value: str, group: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid.

    Bandwidth h = s * n^(-1/5) (s the sample std); the grid runs from
    min - 3h to max + 3h. Values are first counted per distinct value, then each
    grid point is matched only with values in its own and the two adjacent cells
    of width 40h: beyond 40 bandwidths a kernel term is below the smallest
    double and adds nothing, so the result is the full sum without a cross join.
    """
    spark = df.sparkSession
    x = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("x")).filter(
        F.col("x").isNotNull() & F.col("g").isNotNull()
    )
    stats = x.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi")
    )
    stats = stats.filter((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    stats = stats.withColumn("start", F.col("lo") - 3 * F.col("h"))
    stats = stats.withColumn("step", (F.col("hi") - F.col("lo") + 6 * F.col("h")) / F.lit(float(points - 1)))
    stats = stats.withColumn("cell", 40 * F.col("h"))

    values = x.groupBy("g", "x").agg(F.count(F.lit(1)).alias("c")).join(F.broadcast(stats.select("g", "cell")), "g")
    values = values.withColumn("cell_id", F.floor(F.col("x") / F.col("cell")))

    grid = spark.range(points).select(F.col("id").cast("int").alias("point")).crossJoin(F.broadcast(stats))
    grid = grid.withColumn("a", F.col("start") + F.col("point") * F.col("step"))
    grid = grid.withColumn("near", F.floor(F.col("a") / F.col("cell")))
    grid = grid.select("g", "point", "a", "n", "h", F.explode(F.array(F.col("near") - 1, F.col("near"), F.col("near") + 1)).alias("cell_id"))

    pairs = grid.join(values.select("g", "cell_id", "x", "c"), ["g", "cell_id"])
    z = (F.col("a") - F.col("x")) / F.col("h")
    terms = pairs.groupBy("g", "point", "a", "n", "h").agg(F.sum(F.col("c") * F.exp(-z * z / 2)).alias("k"))
    dens = terms.select(
        F.col("g").alias(group),
        "point",
        F.col("a").alias("x"),
        (F.col("k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )
    # Grid points with no value within reach have density 0.
    full = grid.select(F.col("g").alias(group), "point", F.col("a").alias("x")).dropDuplicates([group, "point"])
    out = full.join(dens.select(group, "point", "density"), [group, "point"], "left")
    return out.select(group, "point", F.col("x").alias(value), F.coalesce("density", F.lit(0.0)).alias("density"))


def right_closed_bands(df: DataFrame, value: str, label: str, start: int, width: int, count: int) -> DataFrame:
    """Mean label and mean value in bands (start + i*width, start + (i+1)*width], closed on the right.

    The band index from division is checked against the edges themselves. Every
    band is output; an empty one has 0 rows and NULL means.
    """
    spark = df.sparkSession
    x = F.col("_x")
    d = df.select(F.col(value).cast("double").alias("_x"), F.col(label).alias("_y")).filter(x.isNotNull())
    idx = (F.ceil((x - F.lit(start)) / F.lit(width)) - 1).cast("int")
    d = d.withColumn("_i", idx)
    lower = F.lit(start) + F.col("_i") * F.lit(width)
    d = d.withColumn("_i", F.when(x <= lower, F.col("_i") - 1).when(x > lower + F.lit(width), F.col("_i") + 1).otherwise(F.col("_i")))
    d = d.filter((F.col("_i") >= 0) & (F.col("_i") < count))
    agg = d.groupBy("_i").agg(F.count(F.lit(1)).alias("applicants"), F.avg("_y").alias("default_rate"), F.avg("_x").alias("mean_age"))
    bands = spark.range(count).select(F.col("id").cast("int").alias("_i"))
    out = bands.join(agg, "_i", "left")
    return out.select(
        (F.lit(start) + F.col("_i") * F.lit(width)).cast("int").alias("lower"),
        (F.lit(start) + (F.col("_i") + 1) * F.lit(width)).cast("int").alias("upper"),
        F.coalesce("applicants", F.lit(0)).cast("bigint").alias("applicants"),
        "default_rate",
        "mean_age",
    ).orderBy("lower")
