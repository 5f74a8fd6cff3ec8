"""Writing job results to the shared folder and reading them back."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_output_dir


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet at ``path``; an existing path is an error unless ``mode`` says otherwise."""
    df.write.mode(mode).parquet(path)
    return path


def persist_result(spark: SparkSession, df: DataFrame, job: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (a fresh folder unless ``path`` is given) and return the written table.

    Reading the written table back cuts the lineage, so later steps and retries after a lost
    executor start from durable files instead of recomputing the whole plan.
    """
    target = path or fresh_output_dir(spark, job)
    write_table(df, target)
    return spark.read.parquet(target)


@contextmanager
def unsorted_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Writes that start in this block keep a file open for each of up to ``most`` partition values.

    Otherwise each task sorts its rows by the partition column first, in memory that grows with the task's input.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
