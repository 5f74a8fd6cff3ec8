"""Jobs over the applications table and earlier applications: derived features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import applicant
from ..sources.tables import read_table


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applications")


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications with 13 derived applicant features appended."""
    return applicant.application_features(_apps(spark, data_dir))


def applicant_document_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application: document count, building-data completeness, age, age at document change and document-change timing flag."""
    return applicant.applicant_document_features(_apps(spark, data_dir))


def applicant_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application: payment-to-income rate, household ratios and the mean external score."""
    return applicant.applicant_ratio_features(_apps(spark, data_dir))


def implied_interest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application: the annual interest rate implied by credit amount and monthly annuity."""
    return applicant.implied_interest_rate(_apps(spark, data_dir))


def income_gap_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application: mean income of its gender and education group minus its own income."""
    return applicant.income_gap_by_group(_apps(spark, data_dir))


def loan_rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per earlier loan and each of 60 candidate terms: the implied monthly interest rate."""
    return applicant.loan_rate_table(read_table(spark, data_dir, "previous_applications"))


def annuity_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per earlier loan: the monthly annuity from amount, term and primary interest rate."""
    return applicant.annuity_payment(read_table(spark, data_dir, "previous_applications"))
