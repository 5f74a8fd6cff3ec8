"""Derived applicant features from the applications table.

All features are row-local expressions except the income gap, which compares each applicant
with the mean income of their gender and education group. That group mean is an aggregate
joined back on the group key (adaptive execution broadcasts it when small), not a window over
the group, so a very large group is never sent to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import finance
from ..functions.columns import flag, safe_divide

DOCUMENT_FLAGS = tuple(f"flag_document_{k}" for k in range(2, 22))

# Building measures recorded as average, mode and median.
BUILDING_STEMS = (
    "apartments", "basementarea", "years_beginexpluatation", "years_build", "commonarea",
    "elevators", "entrances", "floorsmax", "floorsmin", "landarea", "livingapartments",
    "livingarea", "nonlivingapartments", "nonlivingarea",
)
BUILDING_STRING_MODES = ("fondkapremont_mode", "housetype_mode", "wallsmaterial_mode", "emergencystate_mode")
BUILDING_COLUMNS = (
    tuple(f"{s}_{k}" for k in ("avg", "mode", "medi") for s in BUILDING_STEMS)
    + ("totalarea_mode",)
    + BUILDING_STRING_MODES
)
# An application has usable building data when fewer than this many building columns are missing.
BUILDING_MISSING_LIMIT = 30

# Half-open ranges of (days_id_publish - days_birth) that mark a document change at the usual
# renewal ages.
DOC_CHANGE_WINDOWS = ((5144, 5326), (7335, 7517), (16467, 16649))

EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")
DAYS_PER_YEAR = 365


def document_features(apps: DataFrame) -> dict:
    """Column expressions for documents, building completeness, ages and document timing."""
    doc_cnt = sum((F.coalesce(F.col(c), F.lit(0)) for c in DOCUMENT_FLAGS[1:]), F.coalesce(F.col(DOCUMENT_FLAGS[0]), F.lit(0)))
    missing = sum((F.col(c).isNull().cast("int") for c in BUILDING_COLUMNS[1:]), F.col(BUILDING_COLUMNS[0]).isNull().cast("int"))
    birth, publish = F.col("days_birth"), F.col("days_id_publish")
    age = F.floor(F.abs(birth) / DAYS_PER_YEAR).cast("int")
    change_year = F.floor((F.abs(birth) - F.abs(publish)) / DAYS_PER_YEAR).cast("int")
    gap = publish - birth
    in_window = None
    for lo, hi in DOC_CHANGE_WINDOWS:
        cond = (gap >= lo) & (gap < hi)
        in_window = cond if in_window is None else (in_window | cond)
    return {
        "doc_cnt": doc_cnt.cast("int"),
        "flag_building_info": flag(missing < BUILDING_MISSING_LIMIT),
        "client_full_age": age,
        "doc_change_year": change_year,
        "doc_change_diff": (age - change_year).cast("int"),
        "flag_doc_change_delay": flag(in_window),
    }


def ratio_features(apps: DataFrame) -> dict:
    """Column expressions for payment-to-income, household ratios and mean external score."""
    income, children = F.col("amt_income_total"), F.col("cnt_children")
    adults = F.col("cnt_fam_members") - children
    score_sum = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in EXTERNAL_SCORES[1:]), F.coalesce(F.col(EXTERNAL_SCORES[0]), F.lit(0.0)))
    return {
        "loan_income_rate": safe_divide(F.col("amt_annuity") * 12, income),
        "avg_children_per_adult": safe_divide(children, adults),
        "avg_income_per_child": F.when(children == 0, F.lit(0.0)).otherwise(safe_divide(income, children)),
        "avg_income_per_adult": safe_divide(income, adults),
        # Always divided by the number of score columns, however many are present.
        "ext_source_weighted": score_sum / len(EXTERNAL_SCORES),
    }


def with_interest_rate(apps: DataFrame) -> DataFrame:
    return finance.with_implied_annual_rate(apps, "amt_credit", "amt_annuity", "amt_interest_rate")


def applicant_document_features(apps: DataFrame) -> DataFrame:
    exprs = document_features(apps)
    return apps.select("sk_id_curr", *[e.alias(k) for k, e in exprs.items()])


def applicant_ratio_features(apps: DataFrame) -> DataFrame:
    exprs = ratio_features(apps)
    return apps.select("sk_id_curr", *[e.alias(k) for k, e in exprs.items()])


def implied_interest_rate(apps: DataFrame) -> DataFrame:
    return with_interest_rate(apps.select("sk_id_curr", "amt_credit", "amt_annuity")).select(
        "sk_id_curr", "amt_interest_rate")


def group_income_means(apps: DataFrame, keys=("code_gender", "name_education_type"),
                       value: str = "amt_income_total") -> DataFrame:
    """Mean of ``value`` per group of non-null keys."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return apps.where(cond).groupBy(*keys).agg(F.avg(value).alias("_group_mean"))


def with_income_gap(apps: DataFrame, keys=("code_gender", "name_education_type"),
                    value: str = "amt_income_total", name: str = "socdem_income_diff") -> DataFrame:
    """Add group mean income minus own income; NULL when a key or the own income is NULL.

    The number of groups is not known in advance, so the join is left to adaptive execution:
    it broadcasts the group means once their measured size is small, and otherwise splits a
    skewed group's partition across tasks.
    """
    means = group_income_means(apps, keys, value)
    joined = apps.join(means, list(keys), "left")
    cols = [c for c in apps.columns]
    return joined.select(*cols, (F.col("_group_mean") - F.col(value)).alias(name))


def income_gap_by_group(apps: DataFrame) -> DataFrame:
    narrow = apps.select("sk_id_curr", "code_gender", "name_education_type", "amt_income_total")
    return with_income_gap(narrow).select("sk_id_curr", "socdem_income_diff")


def application_features(apps: DataFrame) -> DataFrame:
    """All application columns plus the 13 derived applicant features, in one projection and one join."""
    exprs = {}
    exprs.update(document_features(apps))
    exprs.update(ratio_features(apps))
    projected = apps.select("*", *[e.alias(k) for k, e in exprs.items()])
    return with_income_gap(with_interest_rate(projected))


def loan_rate_table(previous: DataFrame, count: int = 60) -> DataFrame:
    """Per earlier loan with positive credit and annuity, the implied monthly rate for each of
    ``count`` candidate terms starting at floor(credit / annuity)."""
    s, a = F.col("amt_credit"), F.col("amt_annuity")
    loans = previous.where((s > 0) & (a > 0)).select("sk_id_prev", "amt_credit", "amt_annuity")
    terms = loans.select("sk_id_prev", "amt_credit", "amt_annuity",
                         F.explode(finance.candidate_terms(s, a, count)).alias("term"))
    return terms.select("sk_id_prev", F.col("term").cast("int").alias("term"),
                        finance.implied_monthly_rate(s, a, F.col("term")).alias("monthly_rate"))


def annuity_payment(previous: DataFrame) -> DataFrame:
    """Monthly annuity for each earlier loan from credit, term and primary interest rate."""
    return previous.select(
        "sk_id_prev",
        finance.annuity(F.col("amt_credit"), F.col("rate_interest_primary") / 12, F.col("cnt_payment")).alias("payment"),
    )


DOC_FEATURES_SQL = """
SELECT sk_id_curr,
  CAST({doc_sum} AS INTEGER) AS doc_cnt,
  CASE WHEN ({missing_sum}) < 30 THEN 1 ELSE 0 END AS flag_building_info,
  CAST(floor(abs(days_birth) / 365.0) AS INTEGER) AS client_full_age,
  CAST(floor((abs(days_birth) - abs(days_id_publish)) / 365.0) AS INTEGER) AS doc_change_year,
  CAST(floor(abs(days_birth) / 365.0) - floor((abs(days_birth) - abs(days_id_publish)) / 365.0) AS INTEGER) AS doc_change_diff,
  CASE WHEN (days_id_publish - days_birth >= 5144 AND days_id_publish - days_birth < 5326)
         OR (days_id_publish - days_birth >= 7335 AND days_id_publish - days_birth < 7517)
         OR (days_id_publish - days_birth >= 16467 AND days_id_publish - days_birth < 16649) THEN 1 ELSE 0 END
    AS flag_doc_change_delay
FROM applications
""".format(
    doc_sum=" + ".join(f"COALESCE({c}, 0)" for c in DOCUMENT_FLAGS),
    missing_sum=" + ".join(f"CASE WHEN {c} IS NULL THEN 1 ELSE 0 END" for c in BUILDING_COLUMNS),
)

RATIO_FEATURES_SQL = """
SELECT sk_id_curr,
  12 * amt_annuity / NULLIF(amt_income_total, 0) AS loan_income_rate,
  cnt_children / NULLIF(cnt_fam_members - cnt_children, 0) AS avg_children_per_adult,
  CASE WHEN cnt_children = 0 THEN 0.0 ELSE amt_income_total / NULLIF(cnt_children, 0) END AS avg_income_per_child,
  amt_income_total / NULLIF(cnt_fam_members - cnt_children, 0) AS avg_income_per_adult,
  (COALESCE(ext_source_1, 0) + COALESCE(ext_source_2, 0) + COALESCE(ext_source_3, 0)) / 3.0 AS ext_source_weighted
FROM applications
"""

INCOME_GAP_SQL = """
WITH g AS (
  SELECT code_gender, name_education_type, AVG(amt_income_total) AS m FROM applications
  WHERE code_gender IS NOT NULL AND name_education_type IS NOT NULL GROUP BY 1, 2
)
SELECT a.sk_id_curr, g.m - a.amt_income_total AS socdem_income_diff
FROM applications a LEFT JOIN g ON a.code_gender = g.code_gender AND a.name_education_type = g.name_education_type
"""

ANNUITY_PAYMENT_SQL = """
SELECT sk_id_prev,
  CASE WHEN amt_credit IS NULL OR cnt_payment IS NULL OR rate_interest_primary IS NULL OR cnt_payment <= 0 THEN NULL
       WHEN rate_interest_primary = 0 THEN amt_credit / cnt_payment
       ELSE amt_credit * (rate_interest_primary / 12) * pow(1 + rate_interest_primary / 12, cnt_payment)
            / (pow(1 + rate_interest_primary / 12, cnt_payment) - 1) END AS payment
FROM previous_applications
"""
