"""Feature recipes for the credit tables.

Each recipe turns one raw history table into one row per applicant
(``SK_ID_CURR``) with a single aggregation, so the whole feature matrix is one
lazy plan: five shuffles keyed by the applicant (plus one by bureau record
for the monthly bureau balances) and left joins that reuse that partitioning.

Share levels (``levels``) map a text column to ``[(value, name)]``. They are
fitted from the data by :func:`fit_levels` for the full matrix, or fixed by
the caller when only a few named shares are needed (serving).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import (
    dedupe_names,
    quoted,
    sanitize_name,
    is_sentinel,
    null_sentinel,
    ratio,
    text_columns,
)
from riskframe.operators import encoding
from riskframe.operators.rollup import entity_rollup, share_exprs, spec_exprs

KEY = "SK_ID_CURR"
BUREAU_KEY = "SK_ID_BUREAU"
PREV_KEY = "SK_ID_PREV"
LABEL = "TARGET"

Levels = Mapping[str, Sequence[tuple[str, str]]]

# Ratios derived on the application table: (output, numerator, denominator).
# Despite the names, none is multiplied by 100.
APPLICATION_RATIOS = [
    ("CREDIT_INCOME_PERCENT", "AMT_CREDIT", "AMT_INCOME_TOTAL"),
    ("ANNUITY_INCOME_PERCENT", "AMT_ANNUITY", "AMT_INCOME_TOTAL"),
    ("DAYS_EMPLOYED_PERCENT", "DAYS_EMPLOYED", "DAYS_BIRTH"),
    ("INCOME_PER_PERSON", "AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS"),
    ("PAYMENT_RATE", "AMT_ANNUITY", "AMT_CREDIT"),
]

# Day columns of previous applications that use the 365243 "no date" sentinel.
PREVIOUS_DAY_COLUMNS = [
    "DAYS_FIRST_DRAWING",
    "DAYS_FIRST_DUE",
    "DAYS_LAST_DUE_1ST_VERSION",
    "DAYS_LAST_DUE",
    "DAYS_TERMINATION",
]

# Statistics per bureau credit, for all credits and again for active and closed ones.
BUREAU_SPEC = [
    ("DAYS_CREDIT", ["min", "max", "mean", "var"]),
    ("DAYS_CREDIT_ENDDATE", ["min", "max", "mean"]),
    ("DAYS_CREDIT_UPDATE", ["mean"]),
    ("CREDIT_DAY_OVERDUE", ["max", "mean"]),
    ("AMT_CREDIT_MAX_OVERDUE", ["mean"]),
    ("AMT_CREDIT_SUM", ["max", "mean", "sum"]),
    ("AMT_CREDIT_SUM_DEBT", ["max", "mean", "sum"]),
    ("AMT_CREDIT_SUM_OVERDUE", ["mean"]),
    ("AMT_CREDIT_SUM_LIMIT", ["mean", "sum"]),
    ("AMT_ANNUITY", ["max", "mean"]),
    ("CNT_CREDIT_PROLONG", ["sum"]),
    ("MONTHS_BALANCE_MIN", ["min"]),
    ("MONTHS_BALANCE_MAX", ["max"]),
    ("MONTHS_BALANCE_SIZE", ["mean", "sum"]),
]

# Statistics per previous application, for all of them and for approved and refused ones.
PREVIOUS_SPEC = [
    ("AMT_ANNUITY", ["min", "max", "mean"]),
    ("AMT_APPLICATION", ["min", "max", "mean"]),
    ("AMT_CREDIT", ["min", "max", "mean"]),
    ("APP_CREDIT_PERC", ["min", "max", "mean", "var"]),
    ("AMT_DOWN_PAYMENT", ["min", "max", "mean"]),
    ("AMT_GOODS_PRICE", ["min", "max", "mean"]),
    ("HOUR_APPR_PROCESS_START", ["min", "max", "mean"]),
    ("RATE_DOWN_PAYMENT", ["min", "max", "mean"]),
    ("DAYS_DECISION", ["min", "max", "mean"]),
    ("CNT_PAYMENT", ["mean", "sum"]),
]

POS_SPEC = [
    ("MONTHS_BALANCE", ["max", "mean", "size"]),
    ("SK_DPD", ["max", "mean"]),
    ("SK_DPD_DEF", ["max", "mean"]),
]

INSTALLMENT_SPEC = [
    ("NUM_INSTALMENT_VERSION", ["nunique"]),
    ("DPD", ["max", "mean", "sum"]),
    ("DBD", ["max", "mean", "sum"]),
    ("AMT_INSTALMENT", ["max", "mean", "sum"]),
    ("DAYS_ENTRY_PAYMENT", ["max", "mean", "sum"]),
    ("PAYMENT_PERC", ["max", "mean", "sum", "var"]),
    ("PAYMENT_DIFF", ["max", "mean", "sum", "var"]),
    ("AMT_PAYMENT", ["min", "max", "mean", "sum"]),
]

CREDIT_CARD_STATS = ["min", "max", "mean", "sum", "var"]


def application_inputs() -> set[str]:
    """The application columns that :func:`application_derived` reads."""
    return {"DAYS_BIRTH", "DAYS_EMPLOYED", *[c for _, num, den in APPLICATION_RATIOS for c in (num, den)]}


def application_derived(apps: DataFrame) -> DataFrame:
    """Age made positive, employment sentinel flagged and nulled, and the five ratios; other columns kept."""
    days_birth = F.abs(F.col("DAYS_BIRTH"))
    employed = null_sentinel(F.col("DAYS_EMPLOYED"))
    derived = {
        "DAYS_BIRTH": days_birth,
        "DAYS_EMPLOYED": employed,
        "DAYS_EMPLOYED_ANOM": is_sentinel(F.col("DAYS_EMPLOYED")).cast("int"),
    }
    sources = {"DAYS_EMPLOYED": employed, "DAYS_BIRTH": days_birth}
    for name, num, den in APPLICATION_RATIOS:
        derived[name] = ratio(sources.get(num, F.col(num)), sources.get(den, F.col(den)))
    cols = [derived.pop(c).alias(c) if c in derived else F.col(c) for c in apps.columns]
    return apps.select(*cols, *[e.alias(n) for n, e in derived.items()])


def previous_prepared(prev: DataFrame) -> DataFrame:
    """Day sentinels nulled and the asked-to-granted ratio added (infinities kept until the end)."""
    repl = {c: null_sentinel(F.col(c)) for c in PREVIOUS_DAY_COLUMNS if c in prev.columns}
    cols = [repl[c].alias(c) if c in repl else F.col(c) for c in prev.columns]
    return prev.select(*cols, ratio(F.col("AMT_APPLICATION"), F.col("AMT_CREDIT")).alias("APP_CREDIT_PERC"))


def installments_prepared(ins: DataFrame) -> DataFrame:
    """Per payment: paid share, amount unpaid, days late and days early (0 when a day is missing)."""
    late = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    early = F.col("DAYS_INSTALMENT") - F.col("DAYS_ENTRY_PAYMENT")
    return ins.select(
        "*",
        ratio(F.col("AMT_PAYMENT"), F.col("AMT_INSTALMENT")).alias("PAYMENT_PERC"),
        (F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT")).alias("PAYMENT_DIFF"),
        F.greatest(late, F.lit(0.0)).alias("DPD"),
        F.greatest(early, F.lit(0.0)).alias("DBD"),
    )


def fit_levels(df: DataFrame, exclude: Sequence[str] = ()) -> dict[str, list[tuple[str, str]]]:
    """Every non-null value of every text column, named ``<COLUMN>_<value>`` made safe for Spark (one job)."""
    cols = text_columns(df, exclude)
    vocab = encoding.collect_vocabulary(df, cols)
    pairs = [(c, v) for c in df.columns if c in vocab for v in sorted(x for x in vocab[c] if x is not None)]
    names = dedupe_names([sanitize_name(f"{c}_{v}") for c, v in pairs], taken=df.columns)
    levels: dict[str, list[tuple[str, str]]] = {}
    for (c, v), n in zip(pairs, names):
        levels.setdefault(c, []).append((v, n))
    return levels


def bureau_features(bureau: DataFrame, balance: DataFrame, levels: Levels | None = None,
                    status_levels: Levels | None = None) -> DataFrame:
    """BURO_ statistics and shares over all credits, ACTIVE_ and CLOSED_ statistics over segments.

    Monthly balances are first rolled up per credit (months min, max, count and
    status shares), joined to their credit, and the status shares then averaged
    without weights over the applicant's credits.
    """
    per_credit = entity_rollup(balance, BUREAU_KEY, [("MONTHS_BALANCE", ["min", "max", "size"])], "", status_levels)
    credits = bureau.join(per_credit, BUREAU_KEY, "left")
    status_spec = [(f"{name}_MEAN", ["mean"]) for pairs in (status_levels or {}).values() for _, name in pairs]
    aggs = spec_exprs(BUREAU_SPEC, "BURO_")
    aggs += share_exprs(levels or {}, "BURO_")
    aggs += spec_exprs(status_spec, "BURO_")
    active = "CREDIT_ACTIVE = 'Active'"
    closed = "CREDIT_ACTIVE = 'Closed'"
    aggs += spec_exprs(BUREAU_SPEC, "ACTIVE_", active)
    aggs += spec_exprs(BUREAU_SPEC, "CLOSED_", closed)
    return credits.filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(*aggs)


def previous_features(prev: DataFrame, levels: Levels | None = None) -> DataFrame:
    """PREV_ statistics and shares, APPROVED_ and REFUSED_ statistics, per applicant."""
    segments = {
        "APPROVED_": "NAME_CONTRACT_STATUS = 'Approved'",
        "REFUSED_": "NAME_CONTRACT_STATUS = 'Refused'",
    }
    return entity_rollup(previous_prepared(prev), KEY, PREVIOUS_SPEC, "PREV_", levels, segments)


def pos_cash_features(pos: DataFrame, levels: Levels | None = None) -> DataFrame:
    """POS_ statistics, shares and the row count per applicant."""
    return entity_rollup(pos, KEY, POS_SPEC, "POS_", levels, count_name="POS_COUNT")


def installment_features(ins: DataFrame) -> DataFrame:
    """INSTAL_ statistics of lateness, early payment, shortfall and paid share, and the row count."""
    return entity_rollup(installments_prepared(ins), KEY, INSTALLMENT_SPEC, "INSTAL_", count_name="INSTAL_COUNT")


def credit_card_features(cc: DataFrame) -> DataFrame:
    """CC_ min, max, mean, sum and var of every column (text encoded first) and the row count."""
    cc = cc.drop(PREV_KEY)
    codes, levels = encoding.fit_encoding(cc, text_columns(cc, [KEY]))
    encoded = encoding.apply_encoding(cc, codes, levels)
    spec = [(c, CREDIT_CARD_STATS) for c in encoded.columns if c != KEY]
    return entity_rollup(encoded, KEY, spec, "CC_", count_name="CC_COUNT")


def null_infinities(df: DataFrame) -> DataFrame:
    """Every infinite (or NaN) value becomes NULL, in one projection built as SQL text in one call."""
    exprs = []
    for f in df.schema.fields:
        q = quoted(f.name)
        if f.dataType.typeName() in ("double", "float"):
            exprs.append(f"CASE WHEN isnan({q}) OR abs({q}) = double('Infinity') THEN NULL ELSE {q} END AS {q}")
        else:
            exprs.append(q)
    return df.selectExpr(*exprs)
