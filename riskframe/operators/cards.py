"""Per-client credit card measures from monthly card balances.

``card_features`` computes, for each of 19 card measures, the mean, sample deviation, sample
variance, first, last, minimum and maximum over all of the client's months, and the same
aggregates over the last three months divided by their all-time values. Missing results are 0.

First and last need an order (month, then card id, then the smaller value on ties), which is
kept in a struct; struct buffers make the aggregation sort based. All 266 aggregates therefore
run in that one aggregation: the table is scanned once and sorted once, and no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import divide_or_zero

# The card measures aggregated per client.
CARD_MEASURES = (
    "amt_balance", "amt_credit_limit_actual", "amt_drawings_atm_current",
    "amt_drawings_current", "amt_drawings_other_current", "amt_drawings_pos_current",
    "amt_inst_min_regularity", "amt_payment_current", "amt_payment_total_current",
    "amt_receivable_principal", "amt_recivable", "amt_total_receivable",
    "cnt_drawings_atm_current", "cnt_drawings_current", "cnt_drawings_other_current",
    "cnt_drawings_pos_current", "cnt_instalment_mature_cum", "sk_dpd", "sk_dpd_def",
)
MOMENT_AGGS = ("mean", "std", "var", "min", "max")
ALL_AGGS = ("mean", "std", "var", "first", "last", "min", "max")
RECENT_MONTHS = -3


def _moment(name: str, v: Column) -> Column:
    return {
        "mean": F.avg(v),
        "std": F.stddev_samp(v),
        "var": F.var_samp(v),
        "min": F.min(v),
        "max": F.max(v),
    }[name]


def _positioned(v: Column, keep: Column | None, last: bool) -> Column:
    """Struct (month, card, value) for ordered first/last; NULL where the value is unusable.

    For ``last`` the value is negated inside the key so that the maximum picks the latest
    position and, among rows sharing it, the smallest value.
    """
    key = F.struct(F.col("months_balance"), F.col("sk_id_prev"), (-v if last else v).alias("v"))
    usable = v.isNotNull() if keep is None else (keep & v.isNotNull())
    return F.when(usable, key)


def _first(v: Column, keep: Column | None = None) -> Column:
    return F.min(_positioned(v, keep, last=False)).getField("v")


def _last(v: Column, keep: Column | None = None) -> Column:
    return -F.max(_positioned(v, keep, last=True)).getField("v")


def first_last(card_balance: DataFrame, measures=("amt_balance", "amt_payment_current")) -> DataFrame:
    """Per client, the earliest and latest non-null value of each measure in month order."""
    aggs = []
    for m in measures:
        v = F.col(m).cast("double")
        aggs += [_first(v).alias(f"{m}_first"), _last(v).alias(f"{m}_last")]
    return card_balance.groupBy("sk_id_curr").agg(*aggs)


def recent_ratio(card_balance: DataFrame, measure: str = "amt_balance", aggs=("mean", "max", "std")) -> DataFrame:
    """Per client, each aggregate over the last three months divided by its all-time value."""
    v = F.col(measure).cast("double")
    recent = F.col("months_balance") >= RECENT_MONTHS
    out = [
        divide_or_zero(_moment(a, F.when(recent, v)), _moment(a, v)).alias(f"{measure}_{a}_recent_ratio")
        for a in aggs
    ]
    return card_balance.groupBy("sk_id_curr").agg(*out)


def card_features(card_balance: DataFrame, measures=CARD_MEASURES) -> DataFrame:
    """The wide per-client card table: 7 aggregates and 7 recent ratios for each measure."""
    recent = F.col("months_balance") >= RECENT_MONTHS
    aggs = []
    for m in measures:
        v = F.col(m).cast("double")
        for a in MOMENT_AGGS:
            aggs.append(_moment(a, v).alias(f"{m}_{a}"))
            aggs.append(_moment(a, F.when(recent, v)).alias(f"{m}_{a}__recent"))
        aggs += [
            _first(v).alias(f"{m}_first"),
            _first(v, recent).alias(f"{m}_first__recent"),
            _last(v).alias(f"{m}_last"),
            _last(v, recent).alias(f"{m}_last__recent"),
        ]
    per_client = card_balance.select("sk_id_curr", "months_balance", "sk_id_prev", *measures).groupBy(
        "sk_id_curr").agg(*aggs)
    base_cols, ratio_cols = [], []
    for m in measures:
        for a in ALL_AGGS:
            base = F.col(f"{m}_{a}")
            base_cols.append(F.coalesce(base, F.lit(0.0)).alias(f"{m}_{a}"))
            ratio_cols.append(divide_or_zero(F.col(f"{m}_{a}__recent"), base).alias(f"{m}_{a}_recent_ratio"))
    return per_client.select("sk_id_curr", *base_cols, *ratio_cols)


CARD_FIRST_LAST_SQL = """
WITH b AS (
  SELECT sk_id_curr, months_balance, sk_id_prev, amt_balance AS v FROM credit_card_balance WHERE amt_balance IS NOT NULL
), p AS (
  SELECT sk_id_curr, months_balance, sk_id_prev, amt_payment_current AS v FROM credit_card_balance WHERE amt_payment_current IS NOT NULL
), bf AS (
  SELECT sk_id_curr, arg_min(v, (months_balance, sk_id_prev, v)) AS f, arg_max(v, (months_balance, sk_id_prev, -v)) AS l FROM b GROUP BY sk_id_curr
), pf AS (
  SELECT sk_id_curr, arg_min(v, (months_balance, sk_id_prev, v)) AS f, arg_max(v, (months_balance, sk_id_prev, -v)) AS l FROM p GROUP BY sk_id_curr
), k AS (SELECT DISTINCT sk_id_curr FROM credit_card_balance)
SELECT k.sk_id_curr, bf.f AS amt_balance_first, bf.l AS amt_balance_last,
       pf.f AS amt_payment_current_first, pf.l AS amt_payment_current_last
FROM k LEFT JOIN bf USING (sk_id_curr) LEFT JOIN pf USING (sk_id_curr)
"""

CARD_RECENT_RATIO_SQL = """
SELECT sk_id_curr,
  COALESCE(AVG(CASE WHEN months_balance >= -3 THEN amt_balance END) / NULLIF(AVG(amt_balance), 0), 0.0) AS amt_balance_mean_recent_ratio,
  COALESCE(MAX(CASE WHEN months_balance >= -3 THEN amt_balance END) / NULLIF(MAX(amt_balance), 0), 0.0) AS amt_balance_max_recent_ratio,
  COALESCE(STDDEV_SAMP(CASE WHEN months_balance >= -3 THEN amt_balance END) / NULLIF(STDDEV_SAMP(amt_balance), 0), 0.0) AS amt_balance_std_recent_ratio
FROM credit_card_balance GROUP BY sk_id_curr
"""
