"""Hand-computed cases for the semantics that a direct translation gets wrong."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskframe.functions.columns import ratio
from riskframe.operators import  metrics, preparation, profiling
from riskframe.operators.rollup import entity_rollup, long_shares
from riskframe.plans import recipes


def test_degenerate_columns_keep_one_value_plus_nulls(spark):
    df = spark.createDataFrame([(None, 1, 1), (None, 1, None)], "a int, b int, c int")
    out = {r["column_name"]: (r["kept"], r["reason"]) for r in profiling.degenerate_columns(df).collect()}
    assert out == {"a": (False, "all_null"), "b": (False, "constant"), "c": (True, None)}


def test_exactly_half_missing_is_dropped(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (2.0,)], "x double")
    row = profiling.sparse_columns(df, 50).first()
    assert row["missing_pct"] == 50.0 and row["kept"] is False


def test_infinite_ratio_voids_mean_and_max_but_not_min(spark):
    df = spark.createDataFrame([(1, 1.0, 0.0), (1, 1.0, 2.0)], "k long, paid double, owed double")
    df = df.withColumn("r", ratio(F.col("paid"), F.col("owed")))
    out = recipes.null_infinities(entity_rollup(df, "k", [("r", ["min", "max", "mean"])], "")).first()
    assert out["r_MIN"] == 0.5 and out["r_MAX"] is None and out["r_MEAN"] is None


def test_missing_payment_day_is_zero_days_late(spark):
    df = spark.createDataFrame(
        [(1, 1, -10.0, -7.0, 1.0, 1.0), (1, 1, -10.0, -12.0, 1.0, 1.0), (1, 1, -10.0, None, 1.0, None)],
        "SK_ID_PREV long, SK_ID_CURR long, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double",
    )
    rows = recipes.installments_prepared(df).collect()
    assert [r["DPD"] for r in rows] == [3.0, 0.0, 0.0]
    assert [r["DBD"] for r in rows] == [0.0, 2.0, 0.0]


def test_segment_sums_follow_the_pandas_rules(spark):
    df = spark.createDataFrame(
        [(1, "A", None), (1, "B", 5.0), (2, "B", 1.0), (3, "A", 4.0)], "k long, s string, x double"
    )
    seg = {"A_": "s = 'A'"}
    out = {r["k"]: r for r in entity_rollup(df, "k", [("x", ["sum", "var"])], "ALL_", segments=seg).collect()}
    assert out[1]["A_x_SUM"] == 0.0  # segment rows, all values NULL
    assert out[2]["A_x_SUM"] is None  # no rows in the segment
    assert out[3]["A_x_VAR"] is None  # one value
    assert out[1]["ALL_x_SUM"] == 5.0


def test_nested_shares_are_unweighted_means(spark):
    bb = spark.createDataFrame([(10, "X"), (20, "0"), (20, "0"), (20, "0")], "SK_ID_BUREAU long, STATUS string")
    per_record = long_shares(bb, "SK_ID_BUREAU", ["STATUS"])
    x = {r["SK_ID_BUREAU"]: r["share"] for r in per_record.filter(F.col("value") == "X").collect()}
    assert x == {10: 1.0}
    levels = {"STATUS": [("X", "STATUS_X")]}
    bureau = spark.createDataFrame([(1, 10, "Closed"), (1, 20, "Closed")], "SK_ID_CURR long, SK_ID_BUREAU long, CREDIT_ACTIVE string")
    cols = ["DAYS_CREDIT", "DAYS_CREDIT_ENDDATE", "DAYS_CREDIT_UPDATE", "CREDIT_DAY_OVERDUE", "AMT_CREDIT_MAX_OVERDUE",
            "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_OVERDUE", "AMT_CREDIT_SUM_LIMIT", "AMT_ANNUITY", "CNT_CREDIT_PROLONG"]
    bureau = bureau.select("*", *[F.lit(1.0).alias(c) for c in cols])
    bmm = bb.withColumn("MONTHS_BALANCE", F.lit(0))
    out = recipes.bureau_features(bureau, bmm, status_levels=levels).first()
    assert out["BURO_STATUS_X_MEAN_MEAN"] == 0.5


def test_age_bands_are_closed_on_the_right(spark):
    df = spark.createDataFrame([(20.0, 1), (25.0, 0), (70.0, 1)], "age double, y int")
    bands = {r["lower"]: r["applicants"] for r in profiling.right_closed_bands(df, "age", "y", 20, 5, 10).collect()}
    assert bands[20] == 1 and bands[65] == 1 and sum(bands.values()) == 2


def test_median_interpolates_and_std_is_population(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    fills = preparation.fit_fill_values(df, ["x"]).first()
    assert fills["median"] == 2.5 and fills["mean"] == 2.5 and fills["most_frequent"] == 1.0
    scale = preparation.fit_scaling(df, ["x"]).first()
    assert scale["scale"] == pytest.approx(1.118034, abs=1e-6)


def test_metrics_from_counts(spark):
    counts = spark.createDataFrame([(5, 1, 2, 2)], "tn long, fp long, fn long, tp long")
    m = metrics.metric_columns(2.0)
    row = counts.select(*[m[k].alias(k) for k in m]).first()
    assert row["custom_cost"] == pytest.approx(2.1) and row["fbeta"] == pytest.approx(10 / 19)
    hard = metrics.hard_label_areas(counts).first()
    assert hard["roc_auc_hard"] == pytest.approx(2 / 3) and hard["aucpr_hard"] == pytest.approx(41 / 60)


def test_score_on_the_threshold_is_rejected(spark):
    df = spark.createDataFrame([(0.29, 1), (0.1, 0)], "score double, label int")
    sweep = {round(r["threshold"], 2): r["tp"] for r in metrics.threshold_sweep(df, "score", "label").collect()}
    assert sweep[0.29] == 1 and sweep[0.3] == 0 and len(sweep) == 90


def test_csv_readers_round_trip(spark, tmp_path):
    from riskframe.sources import files

    # A made-up dictionary with an accented, multi-line description and a trailing space.
    text = 'idx,Table,Row,Description,Special\n1,bureau.csv,SK_ID_CURR ,"Numéro du client\nsur deux lignes",\n2,other.csv,X,y,\n'
    path = tmp_path / "dict.csv"
    path.write_bytes(text.encode("iso-8859-1"))
    rows = files.describe_table(files.read_dictionary_csv(spark, str(path)), "bureau.csv").collect()
    assert [(r["row_num"], r["Row"], r["Description"]) for r in rows] == [(1, "SK_ID_CURR ", "Numéro du client\nsur deux lignes")]
    data = tmp_path / "t.csv"
    data.write_text("a,b\n1,NaN\n2,3.5\n")
    got = files.read_csv(spark, str(data), None).orderBy("a").collect()
    assert got[0]["b"] is None and got[1]["b"] == 3.5
