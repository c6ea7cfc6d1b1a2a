"""Training examples from earlier loans, with what was known about the applicant on the day of each decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import finite_or_null
from riskframe.sources import tables as tb

KEY = tb.ENTITY_KEY
LOAN = "SK_ID_PREV"

# Days after the due day from which a paid instalment makes its loan a bad one.
LATE_DAYS = 30


def best_of_other_loans(events: DataFrame, days: DataFrame, value: str, later: bool = False) -> DataFrame:
    """For each applicant and day: the highest value so far, and the highest from any other loan.

    ``events`` has the applicant, ``SK_ID_PREV``, ``day`` and ``value``; ``days`` the applicants
    and days asked for. Counted are events before the day, or with ``later`` those on the day or
    after it. Returns structs ``best`` and ``second`` of (value, loan), so a loan that must not
    see its own events takes the second where the best is its own. Each applicant's events are
    first reduced to the two best loans of each day, which bounds the rows that are put in order.
    """
    of_loan = events.groupBy(KEY, "day", LOAN).agg(F.max(value).alias("value"))
    place = F.row_number().over(Window.partitionBy(KEY, "day").orderBy(F.desc("value"), F.desc(LOAN)))
    top = of_loan.withColumn("place", place).where("place <= 2").select(KEY, "day", F.struct("value", F.col(LOAN).alias("loan")).alias("event"))
    line = top.unionByName(days.select(KEY, "day").distinct(), allowMissingColumns=True)
    order = [F.desc("day"), F.col("event").desc_nulls_last()] if later else [F.asc("day"), F.col("event").asc_nulls_first()]
    in_order = Window.partitionBy(KEY).orderBy(*order)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line = line.withColumn("best", F.max("event").over(so_far)).withColumn("previous", F.lag("best").over(in_order))
    # A new best loan pushes the previous one to second place; otherwise only other loans compete for it.
    same = F.col("best.loan") == F.col("previous.loan")
    runner_up = F.when(same, F.when(F.col("event.loan") != F.col("best.loan"), F.col("event"))).otherwise(F.col("previous"))
    line = line.withColumn("runner_up", runner_up).withColumn("second", F.max("runner_up").over(so_far))
    return line.where("event IS NULL").select(KEY, "day", "best", "second")


def past_loan_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled example per earlier approved loan: was an instalment paid 30 days late, and what was known before the decision.

    What happened on the decision day or later never reaches a feature, so a model trained on
    these rows sees what it will see when it decides. All events of an applicant are summed per
    day before they are put in order: an applicant with very many rows has no more days than
    others.
    """
    applications, instalments, bureau = (tb.read_table(spark, data_dir, t) for t in (tb.PREVIOUS_APPLICATION, tb.INSTALLMENTS_PAYMENTS, tb.BUREAU))
    due, paid = F.col("DAYS_INSTALMENT"), F.col("DAYS_ENTRY_PAYMENT")
    decided = F.col("DAYS_DECISION").cast("double")
    approved = applications.where("NAME_CONTRACT_STATUS = 'Approved'").select(LOAN, KEY, decided.alias("day"))

    own = instalments.select(LOAN, F.col(KEY).alias("payer"), due.alias("due"), (paid - due > LATE_DAYS).alias("late"))
    loans = approved.join(own, LOAN).groupBy(LOAN, KEY, "day").agg(
        F.coalesce(F.max(F.col("late").cast("int")), F.lit(0)).alias("label"),
        F.count_if((F.col("payer") == F.col(KEY)) & (F.col("due") < F.col("day"))).alias("own_instalments"))

    opened = F.col("DAYS_CREDIT").cast("double")
    amount = F.coalesce(F.round(finite_or_null(F.col("AMT_CREDIT_SUM")), 3).cast("decimal(20,3)"), F.lit(0).cast("decimal(20,3)"))
    changes = [
        applications.select(KEY, decided.alias("day"), F.lit(1).alias("applications"), (F.col("NAME_CONTRACT_STATUS") == "Refused").cast("int").alias("refusals")),
        bureau.select(KEY, opened.alias("day"), F.lit(1).alias("credits"), amount.alias("amount")),
        bureau.where("DAYS_ENDDATE_FACT IS NOT NULL").select(
            KEY, F.greatest(opened, "DAYS_ENDDATE_FACT").alias("day"), F.lit(-1).alias("credits"), (-amount).alias("amount")),
        instalments.select(KEY, due.alias("day"), F.lit(1).alias("instalments")),
    ]
    events = changes[0]
    for change in changes[1:]:
        events = events.unionByName(change, allowMissingColumns=True)
    sums = ["applications", "refusals", "credits", "amount", "instalments"]
    per_day = events.where("day IS NOT NULL").groupBy(KEY, "day").agg(*[F.sum(c).alias(c) for c in sums])
    before = Window.partitionBy(KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = per_day.select(KEY, "day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in sums])

    # An instalment paid before the decision has its final delay; of those still open, the one due first is the latest.
    payments = instalments.where(due.isNotNull() & paid.isNotNull()).select(KEY, LOAN, paid.alias("day"), (paid - due).alias("delay"), (-due).alias("age"))
    settled = best_of_other_loans(payments, approved, "delay").select(KEY, "day", F.col("best").alias("settled"), F.col("second").alias("settled_2"))
    unpaid = best_of_other_loans(payments, approved, "age", later=True).select(KEY, "day", F.col("best").alias("unpaid"), F.col("second").alias("unpaid_2"))
    of_others = lambda name: F.when(F.col(f"{name}.loan") == F.col(LOAN), F.col(f"{name}_2.value")).otherwise(F.col(f"{name}.value"))
    prior = F.col("instalments") - F.col("own_instalments")
    examples = loans.join(known, [KEY, "day"]).join(settled, [KEY, "day"]).join(unpaid, [KEY, "day"])
    return examples.select(
        LOAN, KEY, "label", F.col("applications").alias("prior_applications"), F.col("refusals").alias("prior_refusals"),
        F.col("credits").alias("open_credits"), F.col("amount").cast("double").alias("open_credit_amount"), prior.alias("prior_instalments"),
        F.when(prior > 0, F.greatest(F.lit(0.0), of_others("settled"), F.col("day") + of_others("unpaid"))).alias("worst_delay"))


PAST_LOAN_EXAMPLES_SQL = """
WITH i AS (SELECT SK_ID_PREV AS loan, SK_ID_CURR AS id, CASE WHEN NOT isnan(DAYS_INSTALMENT) THEN DAYS_INSTALMENT END AS due,
                  CASE WHEN NOT isnan(DAYS_ENTRY_PAYMENT) THEN DAYS_ENTRY_PAYMENT END AS paid FROM installments_payments),
b AS (SELECT SK_ID_CURR AS id, DAYS_CREDIT AS opened, CASE WHEN NOT isnan(DAYS_ENDDATE_FACT) THEN DAYS_ENDDATE_FACT END AS closed,
             CASE WHEN NOT isnan(AMT_CREDIT_SUM) THEN AMT_CREDIT_SUM END AS amount FROM bureau),
l AS (SELECT SK_ID_PREV AS loan, SK_ID_CURR AS id, DAYS_DECISION AS d, label FROM previous_application
      JOIN (SELECT loan, coalesce(max((paid - due > 30)::INT), 0) AS label FROM i GROUP BY loan) x ON x.loan = SK_ID_PREV WHERE NAME_CONTRACT_STATUS = 'Approved'),
a AS (SELECT l.loan, count(*) AS n, count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS refused
      FROM l JOIN previous_application p ON p.SK_ID_CURR = l.id AND DAYS_DECISION < d GROUP BY l.loan),
c AS (SELECT l.loan, count(*) AS n, sum(coalesce(amount, 0)) AS amount FROM l JOIN b ON b.id = l.id AND opened < d AND (closed IS NULL OR closed >= d) GROUP BY l.loan),
k AS (SELECT l.loan, count(*) AS n, greatest(coalesce(max(least(paid, d) - due) FILTER (WHERE paid IS NOT NULL), 0), 0) AS worst
      FROM l JOIN i ON i.id = l.id AND i.loan <> l.loan AND due < d GROUP BY l.loan)
SELECT l.loan AS SK_ID_PREV, id AS SK_ID_CURR, label, coalesce(a.n, 0) AS prior_applications, coalesce(a.refused, 0) AS prior_refusals,
  coalesce(c.n, 0) AS open_credits, coalesce(c.amount, 0)::DOUBLE AS open_credit_amount, coalesce(k.n, 0) AS prior_instalments, worst::DOUBLE AS worst_delay
FROM l LEFT JOIN a USING (loan) LEFT JOIN c USING (loan) LEFT JOIN k USING (loan)
"""
