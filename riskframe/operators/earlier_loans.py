"""Per-client measures of earlier applications and of point-of-sale and cash loans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import count_where


def pos_cash_features(balances: DataFrame) -> DataFrame:
    """Loans, completed loans, days-past-due extremes and instalments still to pay of each client.

    Each loan is reduced to one row first, so repeated rows change nothing. What is left to pay is
    the latest known number of future instalments; of several in that month the smallest counts.
    """
    future = F.col("cnt_instalment_future")
    loans = balances.groupBy("sk_id_curr", "sk_id_prev").agg(
        F.coalesce(F.bool_or(F.col("name_contract_status") == "Completed"), F.lit(False)).alias("completed"),
        F.max("sk_dpd").alias("max_dpd"), F.min("sk_dpd").alias("min_dpd"),
        F.max("sk_dpd_def").alias("max_dpd_def"), F.min("sk_dpd_def").alias("min_dpd_def"),
        F.max(F.when(future.isNotNull(), F.struct("months_balance", (-future).alias("less")))).alias("latest"))
    loan = F.col("sk_id_prev").isNotNull()
    return loans.groupBy("sk_id_curr").agg(
        F.count("sk_id_prev").alias("loan_cnt"), count_where(loan & F.col("completed")).alias("completed_loan_cnt"),
        F.max("max_dpd").alias("max_dpd"), F.min("min_dpd").alias("min_dpd"),
        F.max("max_dpd_def").alias("max_dpd_def"), F.min("min_dpd_def").alias("min_dpd_def"),
        F.sum(F.when(loan, -F.coalesce("latest.less", F.lit(0.0))).otherwise(0.0)).alias("remaining_instalments"))


def previous_application_features(applications: DataFrame) -> DataFrame:
    """Earlier applications of each client by outcome, the approval rate, and the mean of credit granted to credit asked."""
    status, asked = F.col("name_contract_status"), F.col("amt_application")
    counts = [count_where(status == value).alias(f"{name}_cnt") for name, value in (
        ("approved", "Approved"), ("refused", "Refused"), ("canceled", "Canceled"), ("unused", "Unused offer"))]
    ratio = F.avg(F.when(asked != 0, F.col("amt_credit") / asked))
    grouped = applications.groupBy("sk_id_curr").agg(F.count(F.lit(1)).alias("application_cnt"), *counts, F.coalesce(ratio, F.lit(0.0)).alias("mean_credit_ratio"))
    return grouped.select("sk_id_curr", "application_cnt", "approved_cnt", "refused_cnt", "canceled_cnt", "unused_cnt",
                          (F.col("approved_cnt") / F.col("application_cnt")).alias("approval_rate"), "mean_credit_ratio")


POS_CASH_FEATURES_SQL = """
WITH rows AS (
  SELECT *, CASE WHEN isnan(cnt_instalment_future) THEN NULL ELSE cnt_instalment_future END AS future FROM pos_cash_balance
), latest AS (
  SELECT sk_id_curr, sk_id_prev, future,
         ROW_NUMBER() OVER (PARTITION BY sk_id_curr, sk_id_prev ORDER BY months_balance DESC NULLS LAST, future) AS k
  FROM rows WHERE future IS NOT NULL AND sk_id_prev IS NOT NULL
), due AS (SELECT sk_id_curr, SUM(future) AS remaining FROM latest WHERE k = 1 GROUP BY sk_id_curr)
SELECT r.sk_id_curr, COUNT(DISTINCT sk_id_prev) AS loan_cnt,
       COUNT(DISTINCT CASE WHEN name_contract_status = 'Completed' THEN sk_id_prev END) AS completed_loan_cnt,
       MAX(sk_dpd) AS max_dpd, MIN(sk_dpd) AS min_dpd, MAX(sk_dpd_def) AS max_dpd_def, MIN(sk_dpd_def) AS min_dpd_def,
       COALESCE(MAX(remaining), 0.0) AS remaining_instalments
FROM rows r LEFT JOIN due d ON r.sk_id_curr IS NOT DISTINCT FROM d.sk_id_curr GROUP BY r.sk_id_curr
"""

PREVIOUS_APPLICATION_FEATURES_SQL = """
WITH rows AS (
  SELECT sk_id_curr, name_contract_status AS status, CASE WHEN isnan(amt_credit) THEN NULL ELSE amt_credit END AS credit,
         CASE WHEN isnan(amt_application) THEN NULL ELSE amt_application END AS asked
  FROM previous_applications
)
SELECT sk_id_curr, COUNT(*) AS application_cnt, COUNT(*) FILTER (status = 'Approved') AS approved_cnt,
       COUNT(*) FILTER (status = 'Refused') AS refused_cnt, COUNT(*) FILTER (status = 'Canceled') AS canceled_cnt,
       COUNT(*) FILTER (status = 'Unused offer') AS unused_cnt,
       COUNT(*) FILTER (status = 'Approved') / COUNT(*) AS approval_rate,
       COALESCE(AVG(CASE WHEN asked <> 0 THEN credit / asked END), 0.0) AS mean_credit_ratio
FROM rows GROUP BY sk_id_curr
"""
