"""Bureau payment history: monthly statuses rolled up to loans, then to clients.

``bureau_balance`` holds one row per bureau loan and month with a status code: ``C`` closed,
``X`` unknown, ``0`` no delay and ``1``..``5`` growing days-past-due buckets. Loans are reduced
first (one pass, all flags as conditional aggregates), attached to their client through
``bureau`` and reduced again per client. Both reductions aggregate partially before the
shuffle, so a loan or client with a huge history costs one row per map partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import divide_or_zero, flag

# Status codes of a bureau loan month and the output column for each.
STATUS_CODES = ("C", "X", "0", "1", "2", "3", "4", "5")
DPD_BUCKETS = (1, 2, 3, 4, 5)


def _status_col(code: str) -> str:
    return f"status_{code.lower()}"


def loan_status_flags(bureau_balance: DataFrame) -> DataFrame:
    """One row per loan: which statuses it ever had, and its closing and opening months.

    ``month_closed`` is the earliest month with status C and ``month_opened`` the earliest
    month with any other status. Repeated input rows change nothing.
    """
    status = F.col("status")
    month = F.col("months_balance")
    aggs = [F.max(flag(status == code)).alias(_status_col(code)) for code in STATUS_CODES]
    aggs += [
        F.min(F.when(status == "C", month)).alias("month_closed"),
        F.min(F.when(status.isNotNull() & (status != "C"), month)).alias("month_opened"),
    ]
    loans = bureau_balance.groupBy("sk_id_bureau").agg(*aggs)
    return loans.select(
        "sk_id_bureau",
        *[_status_col(code) for code in STATUS_CODES],
        (F.lit(1) - F.col("status_c")).alias("active"),
        "month_closed",
        "month_opened",
    )


def loans_with_client(loan_flags: DataFrame, bureau: DataFrame) -> DataFrame:
    """Attach the client to each loan with history; loans missing from either side drop out.

    ``bureau`` repeats a loan only as exact copies, so its (loan, client) pairs are made
    distinct on the loan key; the join then reuses that hash partitioning.
    """
    owners = bureau.select("sk_id_bureau", "sk_id_curr").where(
        F.col("sk_id_bureau").isNotNull() & F.col("sk_id_curr").isNotNull()
    ).dropDuplicates(["sk_id_bureau"])
    return loan_flags.join(owners, "sk_id_bureau", "inner")


def client_history_features(loans: DataFrame) -> DataFrame:
    """Per client: open, closed and delinquent loan counts and rates, and loan recency."""
    aggs = [
        F.sum("active").cast("bigint").alias("active_credit_cnt"),
        F.sum("status_c").cast("bigint").alias("closed_credit_cnt"),
    ]
    aggs += [F.sum(f"status_{k}").cast("bigint").alias(f"dpd_{k}_cnt") for k in DPD_BUCKETS]
    aggs += [
        F.max(F.when(F.col("status_c") == 1, F.col("month_closed"))).alias("_last_closed"),
        F.max(F.when(F.col("active") == 1, F.col("month_opened"))).alias("_last_opened"),
    ]
    per_client = loans.groupBy("sk_id_curr").agg(*aggs)
    credits = F.col("active_credit_cnt") + F.col("closed_credit_cnt")
    dpd_total = sum((F.col(f"dpd_{k}_cnt") for k in DPD_BUCKETS[1:]), F.col("dpd_1_cnt"))
    closed_rate = F.col("closed_credit_cnt") / F.col("credits_cnt")
    return (
        per_client.withColumn("credits_cnt", credits)
        .withColumn("dpd_cnt", dpd_total)
        .select(
            "sk_id_curr",
            "active_credit_cnt",
            "closed_credit_cnt",
            "credits_cnt",
            closed_rate.alias("closed_credits_rate"),
            (F.lit(1.0) - closed_rate).alias("active_credits_rate"),
            *[f"dpd_{k}_cnt" for k in DPD_BUCKETS],
            "dpd_cnt",
            *[divide_or_zero(f"dpd_{k}_cnt", "dpd_cnt").alias(f"dpd_{k}_rate") for k in DPD_BUCKETS],
            F.coalesce("_last_closed", F.lit(0)).cast("int").alias("last_closed_interval"),
            F.coalesce("_last_opened", F.lit(0)).cast("int").alias("last_active_opened_interval"),
        )
    )


def credit_history_features(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Monthly statuses -> loans -> clients: the 18 bureau history features per client."""
    loans = loans_with_client(loan_status_flags(bureau_balance), bureau)
    return client_history_features(loans)


# DuckDB statement over tables registered under their own names; states the same result.
CREDIT_HISTORY_FEATURES_SQL = """
WITH loans AS (
  SELECT sk_id_bureau,
         MAX(CASE WHEN status = 'C' THEN 1 ELSE 0 END) AS c,
         MAX(CASE WHEN status = '1' THEN 1 ELSE 0 END) AS d1,
         MAX(CASE WHEN status = '2' THEN 1 ELSE 0 END) AS d2,
         MAX(CASE WHEN status = '3' THEN 1 ELSE 0 END) AS d3,
         MAX(CASE WHEN status = '4' THEN 1 ELSE 0 END) AS d4,
         MAX(CASE WHEN status = '5' THEN 1 ELSE 0 END) AS d5,
         MIN(CASE WHEN status = 'C' THEN months_balance END) AS month_closed,
         MIN(CASE WHEN status <> 'C' THEN months_balance END) AS month_opened
  FROM bureau_balance GROUP BY sk_id_bureau
), owners AS (
  SELECT DISTINCT sk_id_bureau, sk_id_curr FROM bureau
  WHERE sk_id_bureau IS NOT NULL AND sk_id_curr IS NOT NULL
), j AS (
  SELECT o.sk_id_curr, l.* FROM loans l JOIN owners o USING (sk_id_bureau)
), c AS (
  SELECT sk_id_curr,
         CAST(SUM(1 - c) AS BIGINT) AS active_credit_cnt,
         CAST(SUM(c) AS BIGINT) AS closed_credit_cnt,
         CAST(SUM(d1) AS BIGINT) AS dpd_1_cnt, CAST(SUM(d2) AS BIGINT) AS dpd_2_cnt,
         CAST(SUM(d3) AS BIGINT) AS dpd_3_cnt, CAST(SUM(d4) AS BIGINT) AS dpd_4_cnt,
         CAST(SUM(d5) AS BIGINT) AS dpd_5_cnt,
         MAX(CASE WHEN c = 1 THEN month_closed END) AS lc,
         MAX(CASE WHEN c = 0 THEN month_opened END) AS lo
  FROM j GROUP BY sk_id_curr
)
SELECT sk_id_curr, active_credit_cnt, closed_credit_cnt,
       active_credit_cnt + closed_credit_cnt AS credits_cnt,
       closed_credit_cnt::DOUBLE / (active_credit_cnt + closed_credit_cnt) AS closed_credits_rate,
       1.0 - closed_credit_cnt::DOUBLE / (active_credit_cnt + closed_credit_cnt) AS active_credits_rate,
       dpd_1_cnt, dpd_2_cnt, dpd_3_cnt, dpd_4_cnt, dpd_5_cnt,
       dpd_1_cnt + dpd_2_cnt + dpd_3_cnt + dpd_4_cnt + dpd_5_cnt AS dpd_cnt,
       COALESCE(dpd_1_cnt::DOUBLE / NULLIF(dpd_1_cnt + dpd_2_cnt + dpd_3_cnt + dpd_4_cnt + dpd_5_cnt, 0), 0) AS dpd_1_rate,
       COALESCE(dpd_2_cnt::DOUBLE / NULLIF(dpd_1_cnt + dpd_2_cnt + dpd_3_cnt + dpd_4_cnt + dpd_5_cnt, 0), 0) AS dpd_2_rate,
       COALESCE(dpd_3_cnt::DOUBLE / NULLIF(dpd_1_cnt + dpd_2_cnt + dpd_3_cnt + dpd_4_cnt + dpd_5_cnt, 0), 0) AS dpd_3_rate,
       COALESCE(dpd_4_cnt::DOUBLE / NULLIF(dpd_1_cnt + dpd_2_cnt + dpd_3_cnt + dpd_4_cnt + dpd_5_cnt, 0), 0) AS dpd_4_rate,
       COALESCE(dpd_5_cnt::DOUBLE / NULLIF(dpd_1_cnt + dpd_2_cnt + dpd_3_cnt + dpd_4_cnt + dpd_5_cnt, 0), 0) AS dpd_5_rate,
       CAST(COALESCE(lc, 0) AS INTEGER) AS last_closed_interval,
       CAST(COALESCE(lo, 0) AS INTEGER) AS last_active_opened_interval
FROM c
"""

LOAN_STATUS_FLAGS_SQL = """
SELECT sk_id_bureau,
       MAX(CASE WHEN status = 'C' THEN 1 ELSE 0 END)::INTEGER AS status_c,
       MAX(CASE WHEN status = 'X' THEN 1 ELSE 0 END)::INTEGER AS status_x,
       MAX(CASE WHEN status = '0' THEN 1 ELSE 0 END)::INTEGER AS status_0,
       MAX(CASE WHEN status = '1' THEN 1 ELSE 0 END)::INTEGER AS status_1,
       MAX(CASE WHEN status = '2' THEN 1 ELSE 0 END)::INTEGER AS status_2,
       MAX(CASE WHEN status = '3' THEN 1 ELSE 0 END)::INTEGER AS status_3,
       MAX(CASE WHEN status = '4' THEN 1 ELSE 0 END)::INTEGER AS status_4,
       MAX(CASE WHEN status = '5' THEN 1 ELSE 0 END)::INTEGER AS status_5,
       (1 - MAX(CASE WHEN status = 'C' THEN 1 ELSE 0 END))::INTEGER AS active,
       MIN(CASE WHEN status = 'C' THEN months_balance END)::INTEGER AS month_closed,
       MIN(CASE WHEN status <> 'C' THEN months_balance END)::INTEGER AS month_opened
FROM bureau_balance GROUP BY sk_id_bureau
"""
