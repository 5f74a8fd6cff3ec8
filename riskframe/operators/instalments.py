"""Per-client instalment payment behaviour from the instalment payment records.

A row is one payment towards an instalment (loan, instalment version, instalment number); an
instalment may be paid in several rows, exact repeated rows occur, and an unpaid instalment
has a row with NULL payment day and amount. Payments are first rolled up per instalment
(exact repeats collapse in a set of payment records), then per client. Both steps aggregate
partially before their shuffle, and the first shuffles on the instalment key, so a client
holding a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSTALMENT_KEY = ("sk_id_curr", "sk_id_prev", "num_instalment_version", "num_instalment_number")


def instalment_level(payments: DataFrame) -> DataFrame:
    """One row per instalment: due day and amount, amount paid, last payment day."""
    rec = F.struct("days_instalment", "amt_instalment", "days_entry_payment", "amt_payment")
    per = payments.groupBy(*INSTALMENT_KEY).agg(F.collect_set(rec).alias("_rows"))
    paid = F.filter("_rows", lambda r: r["amt_payment"].isNotNull())
    return per.select(
        *INSTALMENT_KEY,
        F.array_max(F.transform("_rows", lambda r: r["days_instalment"])).alias("due_day"),
        F.array_max(F.transform("_rows", lambda r: r["amt_instalment"])).alias("due_amount"),
        F.aggregate(paid, F.lit(0.0), lambda acc, r: acc + r["amt_payment"]).alias("paid_amount"),
        F.array_max(F.transform(paid, lambda r: r["days_entry_payment"])).alias("last_payment_day"),
        (F.size(paid) > 0).alias("is_paid"),
    )


def payment_behaviour(payments: DataFrame) -> DataFrame:
    """Per client: instalments, paid and unpaid counts, share paid late, mean days late over
    paid instalments, share underpaid, totals due and paid, and paid / due."""
    inst = instalment_level(payments)
    late_days = F.greatest(F.col("last_payment_day") - F.col("due_day"), F.lit(0.0))
    paid = F.col("is_paid")
    per = inst.groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("instalments"),
        F.count(F.when(paid, 1)).alias("paid_instalments"),
        F.count(F.when(paid & (late_days > 0), 1)).alias("_late"),
        F.avg(F.when(paid, late_days)).alias("mean_days_late"),
        F.count(F.when(F.col("paid_amount") < F.col("due_amount"), 1)).alias("_under"),
        F.sum("due_amount").alias("total_due"),
        F.sum("paid_amount").alias("total_paid"),
    )
    return per.select(
        "sk_id_curr", "instalments", "paid_instalments",
        (F.col("instalments") - F.col("paid_instalments")).alias("unpaid_instalments"),
        F.when(F.col("paid_instalments") > 0, F.col("_late") / F.col("paid_instalments")).alias("late_share"),
        "mean_days_late",
        (F.col("_under") / F.col("instalments")).alias("underpaid_share"),
        "total_due", "total_paid",
        F.when(F.col("total_due") > 0, F.col("total_paid") / F.col("total_due")).alias("paid_ratio"),
    )


PAYMENT_BEHAVIOUR_SQL = """
WITH d AS (SELECT DISTINCT * FROM installments_payments),
i AS (
  SELECT sk_id_curr, sk_id_prev, num_instalment_version, num_instalment_number,
         MAX(days_instalment) AS due_day, MAX(amt_instalment) AS due_amount,
         COALESCE(SUM(amt_payment), 0.0) AS paid_amount,
         MAX(CASE WHEN amt_payment IS NOT NULL THEN days_entry_payment END) AS last_day,
         COUNT(amt_payment) > 0 AS is_paid
  FROM d GROUP BY 1, 2, 3, 4
)
SELECT sk_id_curr, COUNT(*) AS instalments, COUNT(*) FILTER (WHERE is_paid) AS paid_instalments,
       COUNT(*) - COUNT(*) FILTER (WHERE is_paid) AS unpaid_instalments,
       CASE WHEN COUNT(*) FILTER (WHERE is_paid) > 0 THEN
         (COUNT(*) FILTER (WHERE is_paid AND greatest(last_day - due_day, 0) > 0))::DOUBLE / COUNT(*) FILTER (WHERE is_paid) END AS late_share,
       AVG(CASE WHEN is_paid THEN greatest(last_day - due_day, 0.0) END) AS mean_days_late,
       (COUNT(*) FILTER (WHERE paid_amount < due_amount))::DOUBLE / COUNT(*) AS underpaid_share,
       SUM(due_amount) AS total_due, SUM(paid_amount) AS total_paid,
       CASE WHEN SUM(due_amount) > 0 THEN SUM(paid_amount) / SUM(due_amount) END AS paid_ratio
FROM i GROUP BY sk_id_curr
"""
