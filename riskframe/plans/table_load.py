"""Loading the credit tables from CSV extracts and checking their keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profiling
from ..sources import csv_io

PRIMARY_KEYS = {"applications": "sk_id_curr", "bureau": "sk_id_bureau", "previous_applications": "sk_id_prev"}
SORTED_BY = {"applications": "sk_id_curr"}
# A header CSV folder and its (column, type) pairs.
Extract = tuple[str, list[tuple[str, str]]]


def load_credit_tables(spark: SparkSession, extracts: dict[str, list[Extract]], location: str, prefix: str = "loaded_") -> DataFrame:
    """Replace the table ``prefix + name`` for each name in ``extracts``, and return ``load_report`` of all of them.

    Several extracts of one table are united by column name; columns that one lacks are NULL there. The first extract
    sets the order of the columns.
    """
    tables = {}
    for name, parts in extracts.items():
        frames = [csv_io.read_csv(spark, path, columns) for path, columns in parts]
        united = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
        united = united.orderBy(SORTED_BY[name]) if name in SORTED_BY else united
        tables[name] = csv_io.replace_table(spark, united, f"{prefix}{name}", location)
    return reduce(DataFrame.unionByName, [load_report(tables, name) for name in tables])


def _orphan_rows(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """``orphan_rows``: rows of a table with a key that is missing in the table it refers to."""
    references = [(column, parent) for child, column, parent in profiling.FOREIGN_KEYS if child == name and parent in tables]
    # Counted first, so that a client with very many rows is a few rows in the joins.
    keys = tables[name].groupBy(*[c for c, _ in references]).count()
    orphan = F.lit(False)
    for i, (column, parent) in enumerate(references):
        known = tables[parent].select(F.col(column).alias(f"_key{i}")).distinct()
        keys = keys.join(known, F.col(column) == F.col(f"_key{i}"), "left")
        orphan = orphan | (F.col(column).isNotNull() & F.col(f"_key{i}").isNull())
    return keys.agg(F.coalesce(F.sum(F.when(orphan, F.col("count"))), F.lit(0)).cast("bigint").alias("orphan_rows"))


def load_report(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """One row for a loaded table: its size, NULL cells (NaN included), whether its key is unique, and rows with orphan keys."""
    table, key = tables[name], PRIMARY_KEYS.get(name)
    empty = [(F.col(f.name).isNull() | F.isnan(f.name) if f.dataType.typeName() in ("double", "float") else F.col(f.name).isNull()).cast("int")
             for f in table.schema.fields]
    counts = table.select(reduce(lambda a, b: a + b, empty).alias("nulls")).agg(
        F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("null_count")).first()
    unique = profiling.key_audit(table, name, key).first().is_unique if key else None
    referring = any(child == name for child, _, _ in profiling.FOREIGN_KEYS)
    orphans = _orphan_rows(tables, name).first().orphan_rows if referring else 0
    return table.sparkSession.createDataFrame(
        [(name, counts.row_count, len(table.columns), counts.null_count, key, unique, orphans)],
        "table_name string, row_count bigint, column_count int, null_count bigint, primary_key string, primary_key_ok boolean, orphan_rows bigint")
