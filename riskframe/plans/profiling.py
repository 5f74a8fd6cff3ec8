"""Profiling, integrity audits and descriptive reports over a folder of credit tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..operators import profiling, reports
from ..session import fresh_output_dir
from ..sources import csv_io
from ..sources.tables import CREDIT_TABLES, read_table
from .output import persist_result

# (table, intended key column) pairs audited for uniqueness.
PRIMARY_KEYS = (
    ("applications", "sk_id_curr"),
    ("bureau", "sk_id_bureau"),
    ("previous_applications", "sk_id_prev"),
    ("bureau_balance", "sk_id_bureau"),
    ("installments_payments", "sk_id_prev"),
    ("credit_log", "line_no"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applications column: position, type, row, non-null and null counts."""
    return profiling.column_profile(read_table(spark, data_dir, "applications"))


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per intended key: rows, NULL keys, distinct keys, repeated keys and whether it is unique."""
    return _union([profiling.key_audit(read_table(spark, data_dir, t), t, c) for t, c in PRIMARY_KEYS])


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose client or loan key has no parent row, for every reference between the credit tables."""
    names = {t for c, _, p in profiling.FOREIGN_KEYS for t in (c, p)}
    tables = {t: read_table(spark, data_dir, t) for t in names}
    return profiling.orphan_audits(spark, tables, profiling.FOREIGN_KEYS)


def storage_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applications column: the narrowest SQL storage type and nullability."""
    return profiling.storage_types(read_table(spark, data_dir, "applications")).drop("position")


def table_definitions(spark: SparkSession, data_dir: str, tables=CREDIT_TABLES) -> DataFrame:
    """CREATE TABLE text for each credit table from its inferred storage types."""
    frames = [profiling.table_definition(profiling.storage_types(read_table(spark, data_dir, t)), t) for t in tables]
    return _union(frames)


def schema_from_profile(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """CREATE TABLE text per credit table, written where a typed load can read it."""
    return persist_result(spark, table_definitions(spark, data_dir).coalesce(1), "table_definitions", output)


def dictionary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applications column: every matching data-dictionary description."""
    apps = read_table(spark, data_dir, "applications")
    return profiling.dictionary_lookup(spark, apps.columns, read_table(spark, data_dir, "field_descriptions"))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per string column of applications: its sorted distinct values and their number."""
    return profiling.distinct_values(read_table(spark, data_dir, "applications"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five bureau loans with the smallest loan ids."""
    return reports.preview_rows(read_table(spark, data_dir, "bureau"))


def gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications per gender value."""
    return reports.gender_counts(read_table(spark, data_dir, "applications"))


def mean_applicant_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean applicant age in whole years."""
    return reports.mean_applicant_age(read_table(spark, data_dir, "applications"))


def higher_education_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of applications per education level in percent, largest first."""
    return reports.higher_education_share(read_table(spark, data_dir, "applications"))


def contract_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier applications per contract type, most common first."""
    return reports.contract_type_counts(read_table(spark, data_dir, "previous_applications"))


def mean_credit_age_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time since bureau credits were opened, in whole months."""
    return reports.mean_credit_age_months(read_table(spark, data_dir, "bureau"))


def csv_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Export bureau_balance as header CSV in a fixed column order and return it read back from
    the files. Without ``output`` the export goes to a folder this job creates and replaces;
    a given ``output`` folder must not exist yet."""
    own = output is None
    target = fresh_output_dir(spark, "csv_export") if own else output
    balance = read_table(spark, data_dir, "bureau_balance")
    return csv_io.export_and_read_back(spark, balance, target, ["sk_id_bureau", "months_balance", "status"],
                                       replace=own)
