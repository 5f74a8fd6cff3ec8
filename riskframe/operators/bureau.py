"""Per-client measures of loans held at other lenders (the ``bureau`` table)."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import count_where, divide_or_zero


def _overdue_aggs():
    active = F.col("credit_active") == "Active"
    return [
        F.coalesce(F.max("amt_credit_max_overdue"), F.lit(0.0)).alias("client_max_overdue"),
        F.coalesce(F.min("amt_credit_max_overdue"), F.lit(0.0)).alias("client_min_overdue"),
        divide_or_zero(
            F.sum(F.when(active, F.col("amt_credit_sum_overdue"))),
            F.sum(F.when(active, F.col("amt_credit_sum"))),
        ).alias("curr_overdue_rate"),
    ]


def overdue_summary(bureau: DataFrame) -> DataFrame:
    """Largest and smallest recorded maximum overdue, and the overdue share of active credit."""
    return bureau.groupBy("sk_id_curr").agg(*_overdue_aggs())


def type_counts(bureau: DataFrame) -> DataFrame:
    """Per client and credit type (long form): loans, loans now overdue, closed loans."""
    return (
        bureau.where(F.col("credit_type").isNotNull())
        .groupBy("sk_id_curr", "credit_type")
        .agg(
            F.count("days_credit_update").alias("loans"),
            count_where(F.col("credit_day_overdue") > 0).alias("overdue_loans"),
            count_where(F.col("credit_active") == "Closed").alias("closed_loans"),
        )
    )


def column_suffix(value: str) -> str:
    """Column-name form of a category value: lower case, runs of other characters as '_'."""
    return re.sub(r"[^0-9a-z]+", "_", value.strip().lower()).strip("_") or "blank"


def unique_names(names) -> list[str]:
    """``names`` in their order, with a number added to those that came before."""
    out: list[str] = []
    for name in names:
        unique, i = name, 1
        while unique in out:
            i += 1
            unique = f"{name}_{i}"
        out.append(unique)
    return out


def credit_type_vocabulary(bureau: DataFrame) -> list[str]:
    """Sorted distinct credit types."""
    return sorted(r[0] for r in bureau.where(F.col("credit_type").isNotNull()).select("credit_type").distinct().collect())


def bureau_features(bureau: DataFrame, credit_types: list[str] | None = None) -> DataFrame:
    """One wide row per client: overdue measures and per-type counts, missing as 0.

    The per-type counts (``cnt_``, ``dpd_`` and ``closed_cnt_`` + type) are conditional
    aggregates in the same single pass as the overdue measures, so the table is shuffled once.
    The type list is fitted once (or passed in) and shared by all three families of columns.
    """
    types = credit_types if credit_types is not None else credit_type_vocabulary(bureau)
    suffixes = unique_names(column_suffix(t) for t in types)
    ctype = F.col("credit_type")
    aggs = _overdue_aggs()
    for t, s in zip(types, suffixes):
        is_t = ctype == t
        aggs.append(F.count(F.when(is_t, F.col("days_credit_update"))).alias(f"cnt_{s}"))
    for t, s in zip(types, suffixes):
        aggs.append(count_where((ctype == t) & (F.col("credit_day_overdue") > 0)).alias(f"dpd_{s}"))
    for t, s in zip(types, suffixes):
        aggs.append(count_where((ctype == t) & (F.col("credit_active") == "Closed")).alias(f"closed_cnt_{s}"))
    return bureau.groupBy("sk_id_curr").agg(*aggs)


BUREAU_OVERDUE_SUMMARY_SQL = """
SELECT sk_id_curr,
       COALESCE(MAX(amt_credit_max_overdue), 0.0) AS client_max_overdue,
       COALESCE(MIN(amt_credit_max_overdue), 0.0) AS client_min_overdue,
       COALESCE(SUM(CASE WHEN credit_active = 'Active' THEN amt_credit_sum_overdue END)
                / NULLIF(SUM(CASE WHEN credit_active = 'Active' THEN amt_credit_sum END), 0), 0.0)
         AS curr_overdue_rate
FROM bureau GROUP BY sk_id_curr
"""

BUREAU_TYPE_COUNTS_SQL = """
SELECT sk_id_curr, credit_type,
       COUNT(days_credit_update) AS loans,
       COUNT(CASE WHEN credit_day_overdue > 0 THEN 1 END) AS overdue_loans,
       COUNT(CASE WHEN credit_active = 'Closed' THEN 1 END) AS closed_loans
FROM bureau WHERE credit_type IS NOT NULL GROUP BY sk_id_curr, credit_type
"""
