"""Table profiling and integrity audits: column profiles, key audits, storage types, DDL.

Every profile is one aggregation pass producing one row of statistics per table, which is
then turned into one row per column with ``inline`` (no per-column passes). Key audits
pre-aggregate the keys before joining, so a hot key costs one row per partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, ByteType, DoubleType, FloatType, IntegerType, LongType,
                               ShortType, StringType, DecimalType)

SMALLINT_RANGE = (-32768, 32767)
INTEGER_RANGE = (-2147483648, 2147483647)
KEY_PREFIX = "sk_id_"


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, type, row count, non-null and null counts."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
    stats = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_nn{i}").alias("non_null"))
        for i, f in enumerate(df.schema.fields)
    ])
    return stats.select(F.col("_rows").alias("rows"), F.inline(entries)).select(
        "column_name", "position", "data_type", "rows", "non_null", (F.col("rows") - F.col("non_null")).alias("nulls"))


def key_audit(df: DataFrame, table: str, column: str) -> DataFrame:
    """Uniqueness audit of one key column: rows, NULL keys, distinct keys and repeated keys."""
    per_key = df.groupBy(F.col(column).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count("k").alias("distinct_non_null"),
        F.count(F.when(F.col("k").isNotNull() & (F.col("n") > 1), F.lit(1))).alias("duplicated_values"),
    ).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "nulls", "distinct_non_null", "duplicated_values",
        (F.col("distinct_non_null") == F.coalesce("rows", F.lit(0))).alias("is_unique"),
    )


def orphan_audits(spark: SparkSession, tables: dict, references) -> DataFrame:
    """For every (child table, child column, parent table) reference: child rows, rows whose
    non-null key has no parent row, and distinct such keys.

    Each child table is scanned once: its key columns are stacked into (reference, key) rows
    and counted per key (a hot key costs one row per partition). Parent keys of all parents
    are gathered once and joined to the counted keys in a single join.
    """
    children = []
    for child in dict.fromkeys(c for c, _, _ in references):
        refs = [(col, parent) for c, col, parent in references if c == child]
        entries = F.array(*[F.struct(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                                     F.lit(parent).alias("parent_table"), F.col(col).cast("bigint").alias("k"))
                            for col, parent in refs])
        children.append(tables[child].select(F.inline(entries)))
    stacked = reduce(lambda a, b: a.unionByName(b), children)
    per_key = stacked.groupBy("child_table", "child_column", "parent_table", "k").agg(F.count(F.lit(1)).alias("n"))
    parent_keys = reduce(lambda a, b: a.unionByName(b), [
        tables[parent].select(F.lit(parent).alias("parent_table"), F.col(col).cast("bigint").alias("k"))
        for parent, col in dict.fromkeys((p, c) for _, c, p in references)
    ]).where(F.col("k").isNotNull()).distinct().withColumn("_has_parent", F.lit(True))
    joined = per_key.join(parent_keys, ["parent_table", "k"], "left")
    orphan = F.col("k").isNotNull() & F.col("_has_parent").isNull()
    counts = joined.groupBy("child_table", "child_column", "parent_table").agg(
        F.sum("n").cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.when(orphan, F.lit(1))).alias("orphan_keys"))
    # Every reference gets a row, also when its child table is empty.
    wanted = spark.createDataFrame(list(references), "child_table string, child_column string, parent_table string")
    return wanted.join(counts, ["child_table", "child_column", "parent_table"], "left").select(
        "child_table", "child_column", "parent_table",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("child_rows", "orphan_rows", "orphan_keys")])


def _type_expr(field, i: int):
    """SQL storage type of column ``i`` from the profile row of ``storage_profile``."""
    name, t = field.name, field.dataType
    nn = F.col(f"_nn{i}")
    if name.startswith(KEY_PREFIX):
        return F.lit("bigint")
    if isinstance(t, (ByteType, ShortType, IntegerType, LongType)):
        lo, hi = F.col(f"_min{i}"), F.col(f"_max{i}")
        return (F.when(nn == 0, F.lit("varchar(1)"))
                .when((lo >= SMALLINT_RANGE[0]) & (hi <= SMALLINT_RANGE[1]), F.lit("smallint"))
                .when((lo >= INTEGER_RANGE[0]) & (hi <= INTEGER_RANGE[1]), F.lit("integer"))
                .otherwise(F.lit("bigint")))
    if isinstance(t, (FloatType, DoubleType, DecimalType)):
        return F.when(nn == 0, F.lit("varchar(1)")).otherwise(F.lit("real"))
    if isinstance(t, BooleanType):
        return F.when(nn == 0, F.lit("varchar(1)")).otherwise(F.lit("boolean"))
    if not isinstance(t, StringType):
        return F.lit(t.simpleString())
    lo, hi = F.col(f"_min{i}"), F.col(f"_max{i}")
    return (F.when(nn == 0, F.lit("varchar(1)"))
            .when(lo == hi, F.concat(F.lit("char("), hi.cast("string"), F.lit(")")))
            .otherwise(F.concat(F.lit("varchar("), hi.cast("string"), F.lit(")"))))


def storage_types(df: DataFrame) -> DataFrame:
    """Narrowest SQL storage type and nullability per column, from one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"_nn{i}"))
        if isinstance(f.dataType, (ByteType, ShortType, IntegerType, LongType)):
            aggs += [F.min(c).alias(f"_min{i}"), F.max(c).alias(f"_max{i}")]
        elif isinstance(f.dataType, StringType):
            aggs += [F.min(F.length(c)).alias(f"_min{i}"), F.max(F.length(c)).alias(f"_max{i}")]
    stats = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 _type_expr(f, i).alias("sql_type"),
                 (F.lit(True) if f.name.startswith(KEY_PREFIX) else (F.col(f"_nn{i}") == F.col("_rows"))).alias("not_null"))
        for i, f in enumerate(df.schema.fields)
    ])
    return stats.select(F.inline(entries))


def table_definition(types: DataFrame, table: str) -> DataFrame:
    """CREATE TABLE text for one table from its storage types (kept in column order)."""
    line = F.concat(F.lit("  "), F.col("column_name"), F.lit(" "), F.col("sql_type"), F.lit(" "),
                    F.when(F.col("not_null"), F.lit("NOT NULL")).otherwise(F.lit("NULL")))
    ordered = F.array_sort(F.collect_list(F.struct("position", line.alias("line"))))
    return types.agg(
        F.lit(table).alias("table_name"),
        F.count(F.lit(1)).cast("int").alias("column_count"),
        F.concat(F.lit(f"CREATE TABLE {table} (\n"), F.array_join(ordered.getField("line"), ",\n"), F.lit(");")).alias("ddl"),
    )


def distinct_values(df: DataFrame) -> DataFrame:
    """Per string column, its sorted distinct non-null values and their number."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    long = df.select(*strings).unpivot([], strings, "column_name", "value").where(F.col("value").isNotNull()).distinct()
    grouped = long.groupBy("column_name").agg(F.array_sort(F.collect_list("value")).alias("values"))
    names = df.sparkSession.createDataFrame([(c,) for c in strings], "column_name string")
    return names.join(grouped, "column_name", "left").select(
        "column_name",
        F.coalesce(F.size("values"), F.lit(0)).cast("bigint").alias("n_distinct"),
        F.coalesce("values", F.array().cast("array<string>")).alias("values"),
    )


def normalised_name(c) -> object:
    """Lower case with surrounding white space (any Unicode space) removed."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def dictionary_lookup(spark: SparkSession, columns: list[str], dictionary: DataFrame) -> DataFrame:
    """Each column name with every dictionary entry whose row name matches it."""
    names = spark.createDataFrame([(c,) for c in columns], "column_name string").withColumn("_k", normalised_name(F.col("column_name")))
    entries = dictionary.select(normalised_name(F.col("row_name")).alias("_k"), "table_name", "description")
    return names.join(entries, "_k", "left").select("column_name", "table_name", "description")


PRIMARY_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT({c}) AS nulls, COUNT(DISTINCT {c}) AS distinct_non_null,
       (SELECT COUNT(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1)) AS duplicated_values,
       COUNT(DISTINCT {c}) = COUNT(*) AS is_unique FROM {t}"""
    for t, c in (("applications", "sk_id_curr"), ("bureau", "sk_id_bureau"), ("previous_applications", "sk_id_prev"),
                 ("bureau_balance", "sk_id_bureau"), ("installments_payments", "sk_id_prev"), ("credit_log", "line_no"))
)

FOREIGN_KEYS = (
    ("bureau", "sk_id_curr", "applications"),
    ("previous_applications", "sk_id_curr", "applications"),
    ("pos_cash_balance", "sk_id_curr", "applications"),
    ("installments_payments", "sk_id_curr", "applications"),
    ("credit_card_balance", "sk_id_curr", "applications"),
    ("bureau_balance", "sk_id_bureau", "bureau"),
    ("pos_cash_balance", "sk_id_prev", "previous_applications"),
    ("installments_payments", "sk_id_prev", "previous_applications"),
    ("credit_card_balance", "sk_id_prev", "previous_applications"),
)

FOREIGN_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS child_table, '{k}' AS child_column, '{p}' AS parent_table, COUNT(*) AS child_rows,
       COUNT(CASE WHEN x.{k} IS NOT NULL AND y.{k} IS NULL THEN 1 END) AS orphan_rows,
       COUNT(DISTINCT CASE WHEN x.{k} IS NOT NULL AND y.{k} IS NULL THEN x.{k} END) AS orphan_keys
       FROM {c} x LEFT JOIN (SELECT DISTINCT {k} FROM {p}) y ON x.{k} = y.{k}"""
    for c, k, p in FOREIGN_KEYS
)
