"""Short descriptive answers about the credit tables (counts, shares and mean durations)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DAYS_PER_YEAR = 365
DAYS_PER_MONTH = 30


def category_counts(df: DataFrame, column: str, name: str = "applications", count_nulls: bool = False) -> DataFrame:
    """Rows per value of ``column``. With ``count_nulls`` False a NULL group counts 0, as
    counting the column itself does."""
    counter = F.count(F.lit(1)) if count_nulls else F.count(F.col(column))
    return df.groupBy(column).agg(counter.alias(name))


def mean_duration(df: DataFrame, column: str, unit_days: int, name: str) -> DataFrame:
    """|mean of a day offset| / unit, rounded half away from zero to a whole number."""
    return df.agg(F.round(F.abs(F.avg(F.col(column))) / unit_days).cast("int").alias(name))


def category_share(df: DataFrame, column: str, name: str = "applications") -> DataFrame:
    """Rows per value and 100 x (share of all rows rounded half up to 3 decimals), largest first.

    The rounding is done in integer arithmetic so that it is exact. The total is a window
    over the grouped counts (one row per category), never over the rows themselves.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(name))
    total = F.sum(name).over(Window.partitionBy())
    thousandths = F.floor((F.col(name) * 2000 + F.col("_total")) / (F.col("_total") * 2))
    return (
        counts.withColumn("_total", total)
        .select(column, name, (thousandths / 10.0).alias("share_pct"))
        .orderBy(F.col("share_pct").desc(), F.col(column).asc_nulls_last())
    )


def gender_counts(apps: DataFrame) -> DataFrame:
    return category_counts(apps, "code_gender")


def mean_applicant_age(apps: DataFrame) -> DataFrame:
    return mean_duration(apps, "days_birth", DAYS_PER_YEAR, "mean_age_years")


def higher_education_share(apps: DataFrame) -> DataFrame:
    return category_share(apps, "name_education_type")


def contract_type_counts(previous: DataFrame) -> DataFrame:
    counts = category_counts(previous, "name_contract_type", count_nulls=True)
    return counts.orderBy(F.col("applications").desc(), F.col("name_contract_type").asc_nulls_last())


def mean_credit_age_months(bureau: DataFrame) -> DataFrame:
    return mean_duration(bureau, "days_credit", DAYS_PER_MONTH, "mean_months")


def preview_rows(df: DataFrame, key: str = "sk_id_bureau", n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key, in key order (a top-k, not a full sort)."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


GENDER_COUNTS_SQL = "SELECT code_gender, COUNT(code_gender) AS applications FROM applications GROUP BY code_gender"
MEAN_APPLICANT_AGE_SQL = "SELECT CAST(round(abs(AVG(days_birth)) / 365) AS INTEGER) AS mean_age_years FROM applications"
HIGHER_EDUCATION_SHARE_SQL = """
SELECT name_education_type, COUNT(*) AS applications,
       CAST(floor((COUNT(*) * 2000 + (SELECT COUNT(*) FROM applications)) / (2 * (SELECT COUNT(*) FROM applications))) AS DOUBLE) / 10.0 AS share_pct
FROM applications GROUP BY name_education_type
"""
CONTRACT_TYPE_COUNTS_SQL = "SELECT name_contract_type, COUNT(*) AS applications FROM previous_applications GROUP BY name_contract_type"
MEAN_CREDIT_AGE_MONTHS_SQL = "SELECT CAST(round(abs(AVG(days_credit)) / 30) AS INTEGER) AS mean_months FROM bureau"
PREVIEW_ROWS_SQL = "SELECT * FROM bureau ORDER BY sk_id_bureau LIMIT 5"
