"""Header CSV files: exporting tables and loading them back under a declared schema.

Exports write the chosen columns in a fixed order with a header line, NULL as an empty field
and quoting where a value needs it. An export replaces a folder only when asked to, and the
export job only asks for that on a folder it created itself. The typed load reads CSV
under a declared schema, fails on any value that does not fit its type, checks string widths
and required columns in one aggregation, and only then replaces the target table, so a bad
file never destroys the previous table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Declared storage of the bureau table: Spark type per column, string widths and the columns
# that may never be empty.
BUREAU_TABLE = {
    "columns": (
        ("sk_id_curr", "bigint"), ("sk_id_bureau", "bigint"), ("credit_active", "string"),
        ("credit_currency", "string"), ("days_credit", "int"), ("credit_day_overdue", "int"),
        ("days_credit_enddate", "double"), ("days_enddate_fact", "double"),
        ("amt_credit_max_overdue", "double"), ("cnt_credit_prolong", "int"), ("amt_credit_sum", "double"),
        ("amt_credit_sum_debt", "double"), ("amt_credit_sum_limit", "double"),
        ("amt_credit_sum_overdue", "double"), ("credit_type", "string"), ("days_credit_update", "int"),
        ("amt_annuity", "double"),
    ),
    "widths": {"credit_active": 8, "credit_currency": 10, "credit_type": 44},
    "required": ("sk_id_curr", "sk_id_bureau", "credit_active", "credit_currency", "days_credit",
                 "credit_day_overdue", "cnt_credit_prolong", "amt_credit_sum_overdue", "credit_type",
                 "days_credit_update"),
}


# A NULL is an empty field and an empty text is "", spaces are kept, and quoted values may hold line breaks.
CSV_OPTIONS = {"header": "true", "escape": '"', "nullValue": "", "emptyValue": '""',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Encodings in which a quotation mark is one byte of its own.
SPLITTABLE_ENCODINGS = ("UTF-8", "ISO-8859-1", "US-ASCII", "WINDOWS-1251", "WINDOWS-1252")


def read_options(spark: SparkSession, path: str, encoding: str = "UTF-8") -> dict[str, str]:
    """Options to read the header CSV files at ``path``.

    A file is read by one task only where a quoted value holds a line break; the line on which such a value
    starts has an odd number of quotation marks.
    """
    lines = spark.read.text(path)
    broken = encoding.upper() not in SPLITTABLE_ENCODINGS or not lines.where(F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1).isEmpty()
    # The reader stands a text that no file holds in for an empty field, so that "" remains a text of its own.
    return CSV_OPTIONS | {"nullValue": uuid.uuid4().hex, "emptyValue": "", "multiLine": str(broken).lower(), "encoding": encoding}


class LoadRejected(ValueError):
    """The CSV breaks the declared types, widths or required columns; nothing was replaced."""


def write_csv(df: DataFrame, path: str, columns, replace: bool = False) -> None:
    """Write ``columns`` in this order as header CSV files; an existing folder is replaced only
    with ``replace``, and is otherwise an error."""
    (df.select(*columns).write.mode("overwrite" if replace else "errorifexists")
       .options(**CSV_OPTIONS).csv(path))


def ddl_schema(columns) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)


# Spark decodes bytes that are not valid in the file's encoding to this character.
REPLACEMENT_CHARACTER = "\ufffd"


def read_csv(spark: SparkSession, path: str, columns, strict: bool = True, encoding: str = "UTF-8",
             drop_invalid_bytes: bool = False) -> DataFrame:
    """Read header CSV under the declared (name, type) columns; with ``strict`` a value that
    does not fit its type fails the read. ``encoding`` is any Java charset name (for Latin-1
    files, ``ISO-8859-1``); ``drop_invalid_bytes`` removes undecodable bytes from strings
    instead of keeping them as replacement characters."""
    df = (spark.read.options(**read_options(spark, path, encoding))
          .option("mode", "FAILFAST" if strict else "PERMISSIVE")
          .schema(ddl_schema(columns)).csv(path))
    if not drop_invalid_bytes:
        return df
    return df.select(*[F.regexp_replace(F.col(n), REPLACEMENT_CHARACTER, "").alias(n) if t == "string" else F.col(n)
                       for n, t in columns])


def validate_table(df: DataFrame, widths: dict, required) -> dict:
    """Counts of rows breaking each width and required-column rule, plus the row count, in one pass."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count(F.when(F.length(F.col(c)) > n, 1)).alias(f"too_long:{c}") for c, n in widths.items()]
    aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"missing:{c}") for c in required]
    return df.agg(*aggs).collect()[0].asDict()


def load_typed_table(spark: SparkSession, csv_path: str, table_name: str, spec: dict, location: str) -> DataFrame:
    """Replace table ``table_name`` with the CSV at ``csv_path`` under the declared ``spec``.

    The data is validated first (types while reading, widths and required columns in one
    aggregation, loaded rows against CSV rows) and written to a new folder below
    ``location``; only then is the old table dropped and recreated over the new files.
    """
    columns = spec["columns"]
    try:
        typed = read_csv(spark, csv_path, columns, strict=True)
        counts = validate_table(typed, spec.get("widths", {}), spec.get("required", ()))
    except LoadRejected:
        raise
    except Exception as exc:
        raise LoadRejected(f"a value does not fit its declared type: {exc}") from exc
    broken = {k: v for k, v in counts.items() if k != "rows" and v}
    if broken:
        raise LoadRejected(f"rule violations: {broken}")
    as_text = StructType([StructField(name, StringType()) for name, _ in columns])
    csv_rows = spark.read.options(**read_options(spark, csv_path)).schema(as_text).csv(csv_path).count()
    if csv_rows != counts["rows"]:
        raise LoadRejected(f"loaded {counts['rows']} rows but the CSV has {csv_rows}")
    return replace_table(spark, typed, table_name, location, csv_rows)


def replace_table(spark: SparkSession, df: DataFrame, table_name: str, location: str, rows: int | None = None) -> DataFrame:
    """Write ``df`` to a new folder below ``location`` and put table ``table_name`` over it, in place of an earlier one.

    The earlier table stays if other than ``rows`` rows were written."""
    target = f"{location.rstrip('/')}/{table_name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(target)
    if rows is not None and (written := spark.read.parquet(target).count()) != rows:
        raise LoadRejected(f"wrote {written} rows but the CSV has {rows}")
    if spark.catalog.tableExists(table_name):
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise LoadRejected(f"{table_name} is a managed table; only tables over loaded files are replaced")
        # Dropping an external table removes the catalog entry only; earlier files stay.
        spark.sql(f"DROP TABLE {table_name}")
    spark.catalog.createTable(table_name, path=target, source="parquet")
    return spark.table(table_name)


def export_and_read_back(spark: SparkSession, df: DataFrame, path: str, columns, replace: bool = False) -> DataFrame:
    """Write ``columns`` of ``df`` as header CSV at ``path`` and return the folder read back
    with the same column types."""
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    write_csv(df, path, columns, replace)
    return read_csv(spark, path, [(c, fields[c]) for c in columns], strict=True)
