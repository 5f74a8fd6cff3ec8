"""Reading the credit tables.

Each table is one Parquet dataset named after the table inside a data folder. Floating point
NaN is turned into NULL on read, so that every aggregate skips missing values the same way
(Spark's ``avg`` would otherwise propagate NaN).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

CREDIT_TABLES = (
    "applications",
    "bureau",
    "bureau_balance",
    "previous_applications",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every float and double column, keeping column order."""
    cols = []
    changed = False
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.col(field.name)
            cols.append(F.when(F.isnan(c), F.lit(None).cast(field.dataType)).otherwise(c).alias(field.name))
            changed = True
        else:
            cols.append(F.col(field.name))
    return df.select(*cols) if changed else df


def read_table(spark: SparkSession, data_dir: str, name: str, clean_nan: bool = True) -> DataFrame:
    """Load table ``name`` from ``data_dir``; NaN becomes NULL unless ``clean_nan`` is False."""
    df = spark.read.parquet(table_path(data_dir, name))
    return nan_to_null(df) if clean_nan else df
