"""How credits develop over time: payment status from month to month, first defaults by age, and arrears from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import finite_or_null
from riskframe.sources import tables as tb

# Days past due from which a loan counts as overdue in the default curves.
OVERDUE_DAYS = 30


def status_transitions(months: DataFrame, key: str, month: str, status: str) -> DataFrame:
    """How often each status is followed by each status of the same ``key`` one month later.

    Returns ``from_status``, ``to_status``, ``transitions`` and ``share`` of all transitions from
    that status. Repeated rows count once, a gap between months makes no transition, and of
    several statuses in one month each counts. Months are matched by key and number, so a
    key with very many months is spread over the tasks.
    """
    rows = months.select(F.col(key).alias("id"), F.col(month).alias("month"), F.col(status).alias("from_status")).dropna().distinct()
    later = rows.select("id", (F.col("month") - 1).alias("month"), F.col("from_status").alias("to_status"))
    counts = rows.join(later, ["id", "month"]).groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))
    totals = counts.groupBy("from_status").agg(F.sum("transitions").alias("total"))
    return counts.join(totals, "from_status").select("from_status", "to_status", "transitions", (F.col("transitions") / F.col("total")).alias("share"))


def delinquency_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll rates of bureau credits: how often each monthly payment status is followed by each status in the next month."""
    return status_transitions(tb.read_table(spark, data_dir, tb.BUREAU_BALANCE), "SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS")


DELINQUENCY_TRANSITIONS_SQL = """
WITH m AS (SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM bureau_balance),
c AS (SELECT a.STATUS AS from_status, b.STATUS AS to_status, count(*) AS transitions
      FROM m a JOIN m b ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1 GROUP BY a.STATUS, b.STATUS)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_status) AS share FROM c
"""


def default_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of earlier loans that are 30 days overdue by each month of age, per contract type.

    Loans are watched for different times, so each month's new defaults are set against the
    loans still watched then (the Kaplan-Meier estimate). Each loan is reduced to its ages,
    its first default and its last month before contract types are compared.
    """
    months = ["SK_ID_PREV", "MONTHS_BALANCE", "SK_DPD"]
    rows = tb.read_raw(spark, data_dir, tb.POS_CASH_BALANCE).select(*months).unionByName(tb.read_raw(spark, data_dir, tb.CREDIT_CARD_BALANCE).select(*months))
    month = F.col("MONTHS_BALANCE")
    loans = rows.groupBy("SK_ID_PREV").agg(
        F.min(month).alias("first"), F.max(month).alias("last"), F.min(F.when(F.col("SK_DPD") >= OVERDUE_DAYS, month)).alias("overdue"),
        F.collect_set(month).alias("months"))
    types = tb.read_raw(spark, data_dir, tb.PREVIOUS_APPLICATION).select("SK_ID_PREV", "NAME_CONTRACT_TYPE")
    ages = loans.join(types, "SK_ID_PREV", "left").select(
        F.coalesce("NAME_CONTRACT_TYPE", F.lit("unknown")).alias("contract_type"), "first", "overdue",
        F.coalesce("overdue", "last").alias("left_at"), F.explode("months").alias("month"))
    leaves = F.col("month") == F.col("left_at")
    counts = ages.groupBy("contract_type", (F.col("month") - F.col("first")).alias("age")).agg(
        F.count_if(leaves).alias("leaving"), F.count_if(leaves & F.col("overdue").isNotNull()).alias("newly_overdue"))
    by_age = Window.partitionBy("contract_type").orderBy("age")
    curve = counts.withColumn("at_risk", F.sum("leaving").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))).where("at_risk > 0")
    kept = F.product(1 - F.col("newly_overdue") / F.col("at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return curve.select("contract_type", "age", "at_risk", "newly_overdue", (1 - kept).alias("overdue_share"))


DEFAULT_CURVES_SQL = """
WITH r AS (SELECT SK_ID_PREV AS id, MONTHS_BALANCE AS m, SK_DPD AS d FROM pos_cash_balance
           UNION ALL SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM credit_card_balance),
l AS (SELECT id, min(m) AS lo, max(m) - min(m) AS watched, min(m) FILTER (WHERE d >= 30) - min(m) AS overdue FROM r GROUP BY id),
t AS (SELECT l.*, coalesce(NAME_CONTRACT_TYPE, 'unknown') AS contract_type FROM l LEFT JOIN previous_application p ON p.SK_ID_PREV = l.id),
a AS (SELECT DISTINCT contract_type, m - lo AS age FROM r JOIN t USING (id)),
c AS (SELECT a.contract_type, a.age, count(*) FILTER (WHERE watched >= age AND (overdue IS NULL OR overdue >= age)) AS at_risk,
             count(*) FILTER (WHERE overdue = age) AS newly_overdue FROM a JOIN t USING (contract_type) GROUP BY a.contract_type, a.age)
SELECT *, 1 - product(1 - newly_overdue / at_risk) OVER (PARTITION BY contract_type ORDER BY age) AS overdue_share FROM c WHERE at_risk > 0
"""


def loan_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arrears of every earlier loan from day to day: the worst shortfall, its day, days behind and what was left open.

    An instalment paid in parts is owed once. What is owed and paid is summed per loan and
    day first, so the running balance of a loan has one row per day on which it changes.
    Amounts are added as decimals, so a loan that was paid in full ends at exactly 0.
    """
    rows = tb.read_table(spark, data_dir, tb.INSTALLMENTS_PAYMENTS).distinct()
    amount = lambda c: F.round(finite_or_null(F.col(c)), 3).cast("decimal(20,3)")
    one = ["SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT"]
    owed = rows.groupBy(*one).agg(F.max(amount("AMT_INSTALMENT")).alias("change"))
    paid = rows.select("SK_ID_PREV", F.col("DAYS_ENTRY_PAYMENT").alias("day"), (-amount("AMT_PAYMENT")).alias("change"), F.lit(0).alias("instalment"))
    events = owed.select("SK_ID_PREV", F.col("DAYS_INSTALMENT").alias("day"), "change", F.lit(1).alias("instalment")).unionByName(paid)
    # Events that change nothing before day 0 keep the loan and its number of instalments, on no day.
    counts = (F.col("day") < 0) & F.col("change").isNotNull()
    days = events.groupBy("SK_ID_PREV", F.when(counts, F.col("day").cast("long")).alias("day")).agg(
        F.sum(F.when(counts, F.col("change"))).alias("change"), F.sum("instalment").alias("instalments"))
    by_day = Window.partitionBy("SK_ID_PREV").orderBy(F.col("day").asc_nulls_first())
    balance = F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    arrears = days.select("SK_ID_PREV", "instalments", "day", F.greatest(F.coalesce(balance, F.lit(0)), F.lit(0)).cast("decimal(20,3)").alias("arrears"),
                          (F.coalesce(F.lead("day").over(by_day), F.lit(0)) - F.col("day")).alias("days"))
    behind = F.col("arrears") > 0
    return arrears.groupBy("SK_ID_PREV").agg(
        F.sum("instalments").alias("instalments"), F.max("arrears").cast("double").alias("peak_arrears"),
        F.max_by(F.when(behind, F.col("day")), F.struct("arrears", -F.col("day"))).alias("peak_day"),
        F.coalesce(F.sum(F.when(behind, F.col("days"))), F.lit(0)).alias("days_behind"),
        F.coalesce(F.max_by("arrears", "day"), F.lit(0)).cast("double").alias("final_arrears"))


LOAN_ARREARS_SQL = """
WITH i AS (SELECT DISTINCT SK_ID_PREV AS id, NUM_INSTALMENT_VERSION AS v, NUM_INSTALMENT_NUMBER AS k, SK_ID_CURR,
    CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END AS due,
    CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END AS day,
    CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE round(AMT_INSTALMENT, 3)::DECIMAL(20,3) END AS owed,
    CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE round(AMT_PAYMENT, 3)::DECIMAL(20,3) END AS paid FROM installments_payments),
o AS (SELECT id, due AS day, max(owed) AS change FROM i GROUP BY id, v, k, due),
n AS (SELECT id, count(*) AS instalments FROM o GROUP BY id),
e AS (SELECT * FROM o UNION ALL SELECT id, day, -paid FROM i),
d AS (SELECT id, day, sum(change) AS change FROM e WHERE day < 0 AND change IS NOT NULL GROUP BY id, day),
b AS (SELECT id, day, greatest(sum(change) OVER (PARTITION BY id ORDER BY day), 0) AS arrears,
             coalesce(lead(day) OVER (PARTITION BY id ORDER BY day), 0) - day AS days FROM d)
SELECT n.id AS SK_ID_PREV, any_value(instalments) AS instalments, coalesce(max(arrears), 0)::DOUBLE AS peak_arrears,
  CASE WHEN max(arrears) > 0 THEN arg_min(day, {'a': -arrears, 'd': day}) END AS peak_day,
  coalesce(sum(days) FILTER (WHERE arrears > 0), 0) AS days_behind, coalesce(arg_max(arrears, day), 0)::DOUBLE AS final_arrears
FROM n LEFT JOIN b USING (id) GROUP BY n.id
"""
