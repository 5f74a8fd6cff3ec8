"""A training corpus from raw documents: language, near duplicates, personal data, source mix, packing.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go on, with all their
columns; the last one returns training sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.language_spans import keep_identified
from riskframe.llm.packing import pack_documents
from riskframe.llm.personal_data import redact_documents
from riskframe.llm.simhash_dedup import drop_near_duplicates
from riskframe.llm.source_mixing import mixed_documents
from riskframe.plans.output import persist_result
from riskframe.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognised language."""
    return keep_identified(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(spark, docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and credentials in the texts."""
    return redact_documents(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop or repeat documents until the sources have their target shares."""
    return mixed_documents(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fill training sequences with the documents."""
    return pack_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("language", identify_language),
    ("near duplicates", deduplicate),
    ("personal data", redact_personal_data),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = persist_result(spark, stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
