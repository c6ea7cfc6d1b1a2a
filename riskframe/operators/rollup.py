"""Entity rollups: many child rows to one row of statistics per key.

A spec is an ordered list of ``(column, [statistics])``. Statistics are
``min``, ``max``, ``mean``, ``sum``, ``var`` (sample), ``size`` (rows, NULLs
included) and ``nunique`` (distinct non-null values). Output columns are
named ``<PREFIX><COLUMN>_<STAT>``.

Everything a table contributes - the whole-group statistics, category shares
and every status segment - is compiled into ONE ``groupBy(key).agg(...)``: a
single scan and a single shuffle with partial aggregation on the map side,
which also keeps a hot key (one applicant holding a large share of the rows)
from landing whole in one task. Segments are conditional aggregates
(``stat(when(segment, x))``), not filtered copies joined back.

Semantics kept from the pandas original:
* ``sum`` of only-NULL values is 0, but a key with no rows in a segment gets
  NULL for every statistic of that segment;
* ``var`` is the sample variance, NULL for one value;
* infinities propagate into mean, max and sum; an undefined result (NaN, such
  as +inf plus -inf) becomes NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import sql_string, stack_columns

STATS = ("min", "max", "mean", "sum", "var", "size", "nunique")

Spec = Sequence[tuple[str, Sequence[str]]]


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _defined(sql: str) -> str:
    return f"CASE WHEN isnan({sql}) THEN NULL ELSE {sql} END"


def stat_sql(column: str, stat: str, segment: str | None = None) -> str:
    """SQL text of one statistic of ``column`` over the group, or over its rows where ``segment`` (SQL) holds."""
    if stat not in STATS:
        raise ValueError(f"unknown statistic {stat!r}; expected one of {STATS}")
    x = _q(column)
    xd = f"CAST({x} AS DOUBLE)"
    if segment is not None:
        x = f"CASE WHEN {segment} THEN {x} END"
        xd = f"CASE WHEN {segment} THEN {xd} END"
    if stat == "min":
        e = f"min({xd})"
    elif stat == "max":
        e = f"max({xd})"
    elif stat == "mean":
        e = _defined(f"avg({xd})")
    elif stat == "sum":
        e = _defined(f"coalesce(sum({xd}), 0D)")
    elif stat == "var":
        e = _defined(f"var_samp({xd})")
    elif stat == "size":
        e = "count(1)" if segment is None else f"count_if({segment})"
    else:
        e = f"count(DISTINCT {x})"
    if segment is not None and stat in ("sum", "size", "nunique"):
        e = f"CASE WHEN count_if({segment}) > 0 THEN {e} END"
    return e


def spec_exprs(spec: Spec, prefix: str, segment: str | None = None) -> list[Column]:
    """Aggregate columns named ``<prefix><COLUMN>_<STAT>``; ``segment`` is a SQL condition."""
    return [F.expr(f"{stat_sql(c, s, segment)} AS {_q(f'{prefix}{c}_{s.upper()}')}") for c, stats in spec for s in stats]


def share_exprs(levels: Mapping[str, Sequence[tuple[str, str]]], prefix: str) -> list[Column]:
    """Share of the group's rows whose column equals each level; NULL rows stay in the denominator.

    ``levels`` maps a column to ``[(value, name)]``; the output column is
    ``<PREFIX><name>_MEAN``.
    """
    out = []
    for column, pairs in levels.items():
        for value, name in pairs:
            out.append(F.expr(f"avg(CAST({_q(column)} <=> {sql_string(value)} AS DOUBLE)) AS {_q(f'{prefix}{name}_MEAN')}"))
    return out


def entity_rollup(
    df: DataFrame,
    key: str,
    spec: Spec,
    prefix: str,
    levels: Mapping[str, Sequence[tuple[str, str]]] | None = None,
    segments: Mapping[str, str] | None = None,
    count_name: str | None = None,
) -> DataFrame:
    """One row per non-null key with the spec's statistics, shares, segment statistics and a row count."""
    aggs = spec_exprs(spec, prefix)
    if levels:
        aggs += share_exprs(levels, prefix)
    for seg_prefix, cond in (segments or {}).items():
        aggs += spec_exprs(spec, seg_prefix, cond)
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def all_columns_spec(df: DataFrame, exclude: Sequence[str], stats: Sequence[str]) -> list[tuple[str, list[str]]]:
    """The same statistics for every column but ``exclude``."""
    return [(c, list(stats)) for c in df.columns if c not in set(exclude)]


def long_shares(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """(key, column_name, value, share) for every key, text column and non-null value it holds.

    The share's denominator is all of the key's rows, NULL values included.
    Computed in long form, so no vocabulary has to be known in advance.
    """
    long = stack_columns(df.filter(F.col(key).isNotNull()), [key], columns, "column_name", "value", "string")
    counts = long.groupBy(key, "column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    total = F.sum("c").over(Window.partitionBy(key, "column_name"))
    shares = counts.withColumn("share", F.col("c") / total)
    return shares.filter(F.col("value").isNotNull()).select(key, "column_name", "value", "share")
