"""Column expressions: missing values, guarded ratios, seeded hashes and names.

All expressions are built-in Spark SQL functions, so they stay inside whole-stage
code generation and work with ANSI mode on.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The day-count value the loan files use for "no date".
DAY_SENTINEL = 365243

POS_INF = float("inf")
NEG_INF = float("-inf")

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Numeric columns of ``df`` in schema order, minus ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in skip]


def text_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """String columns of ``df`` in schema order, minus ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]


def is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, FLOAT_TYPES)


def quoted(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating-point column (one projection, built as SQL text in one call)."""
    exprs = []
    for f in df.schema.fields:
        q = quoted(f.name)
        exprs.append(f"CASE WHEN isnan({q}) THEN NULL ELSE {q} END AS {q}" if isinstance(f.dataType, FLOAT_TYPES) else q)
    return df.selectExpr(*exprs)


def is_missing(c: Column, floating: bool) -> Column:
    """NULL, or NaN for floating-point columns."""
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def is_finite(c: Column) -> Column:
    """Non-null, not NaN and not infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(POS_INF))


def finite_or_null(c: Column) -> Column:
    """The value when finite, else NULL."""
    return F.when(is_finite(c), c)


def ratio(num: Column, den: Column) -> Column:
    """Plain floating-point division without ANSI errors.

    NULL if either side is NULL or both are 0 (0/0 is undefined); a nonzero value
    over 0 is an infinity with the sign of the numerator.
    """
    num = num.cast("double")
    den = den.cast("double")
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den == 0, F.when(num > 0, F.lit(POS_INF)).when(num < 0, F.lit(NEG_INF)))
        .otherwise(num / den)
    )


def null_sentinel(c: Column, sentinel: float = DAY_SENTINEL) -> Column:
    """The value with ``sentinel`` turned into NULL."""
    return F.when(c != F.lit(sentinel), c)


def is_sentinel(c: Column, sentinel: float = DAY_SENTINEL) -> Column:
    """True where the value equals ``sentinel``; NULL compares as false."""
    return c.eqNullSafe(F.lit(sentinel))


def uniform_hash(prefix: str, key: Column) -> Column:
    """A seeded uniform draw in [0, 1) from a key.

    The first 8 hex digits of md5(prefix || decimal key), read as an integer and
    divided by 2^32. It depends only on the key, never on row order or
    partitioning, so splits and samples are reproducible on any cluster.
    """
    digest = F.md5(F.concat(F.lit(prefix), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


_WORD = re.compile(r"\w", re.UNICODE)


def sanitize_name(name: str) -> str:
    """Replace every character that is not a letter, digit or underscore (any script) by '_'."""
    return "".join(ch if (ch.isalnum() or ch == "_") and _WORD.match(ch) else "_" for ch in name)


def dedupe_names(names: Sequence[str], taken: Iterable[str] = ()) -> list[str]:
    """Resolve case-insensitive collisions by adding the first free suffix _2, _3, ...

    Spark resolves column names without regard to case, so ``Foo`` and ``foo``
    cannot live in one table. ``taken`` holds names already in use.
    """
    used = {t.lower() for t in taken}
    # The first suffix that may be free for each name; names stay in use, so it never goes back.
    free: dict[str, int] = {}
    out = []
    for name in names:
        candidate = name
        k = free.get(name.lower(), 2)
        while candidate.lower() in used:
            candidate = f"{name}_{k}"
            k += 1
        free[name.lower()] = max(2, k - 1)
        used.add(candidate.lower())
        out.append(candidate)
    return out


def stack_columns(df: DataFrame, keep: Sequence[str], columns: Sequence[str], name_col: str, value_col: str,
                  value_type: str | None = None) -> DataFrame:
    """Unpivot ``columns`` into (name_col, value_col) rows, keeping ``keep``.

    Values are cast to ``value_type`` when given so that mixed types can share
    one column.
    """
    if not columns:
        raise ValueError("no columns to stack")
    vals = [F.col(c).cast(value_type) if value_type else F.col(c) for c in columns]
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), v.alias(value_col)) for c, v in zip(columns, vals)])
    return df.select(*keep, F.inline(pairs))


def sql_string(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def missing_sql(df: DataFrame, name: str) -> str:
    """SQL condition: the column is NULL, or NaN for floating-point columns."""
    q = quoted(name)
    return f"({q} IS NULL OR isnan({q}))" if is_float(df, name) else f"({q} IS NULL)"


def one_row_to_long(row_df: DataFrame, names: Sequence[str], fields: Sequence[str], name_col: str = "column_name") -> DataFrame:
    """Turn a one-row aggregate with columns ``<name>__<field>`` into one row per name.

    Used after a single wide aggregation that computes several statistics for
    many columns in one pass over the data.
    """
    structs = ", ".join(
        f"struct({sql_string(n)} AS {quoted(name_col)}, "
        + ", ".join(f"{quoted(f'{n}__{f}')} AS {quoted(f)}" for f in fields)
        + ")"
        for n in names
    )
    return row_df.selectExpr(f"inline(array({structs}))")
