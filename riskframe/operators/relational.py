"""Joining per-client feature blocks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def join_feature_blocks(blocks: list[DataFrame], key: str = "sk_id_curr", fill: float = 0) -> DataFrame:
    """Full outer join of feature blocks on ``key``; numeric gaps become ``fill``.

    Each block must have one row per key and no column names in common besides the key.
    Blocks that come out of an aggregation on the key are already hash-partitioned by it, so
    the underlying tables are shuffled once, by their own aggregation. A full outer join's
    output is not partitioned by the key, so each further join reshuffles the joined rows;
    those are per-key aggregates, far fewer than the raw rows. (Left-joining the blocks onto a
    union of their keys would avoid that, but evaluates every block twice.)
    """
    seen = {key}
    for b in blocks:
        clash = (set(b.columns) - {key}) & seen
        if clash:
            raise ValueError(f"feature blocks share columns: {sorted(clash)}")
        seen |= set(b.columns)
    joined = reduce(lambda a, b: a.join(b, key, "full"), blocks)
    numeric = [f.name for f in joined.schema.fields if isinstance(f.dataType, NumericType) and f.name != key]
    return joined.select(key, *[F.coalesce(F.col(c), F.lit(fill).cast(joined.schema[c].dataType)).alias(c)
                                for c in numeric],
                         *[c for c in joined.columns if c != key and c not in numeric])


def client_labels(applications: DataFrame, label: str = "target") -> DataFrame:
    """``sk_id_curr`` and ``label`` of each labelled application, one row per client."""
    return applications.where(F.col(label).isNotNull()).select("sk_id_curr", label).dropDuplicates(["sk_id_curr"])


def loan_labels(bureau: DataFrame, clients: DataFrame) -> DataFrame:
    """``sk_id_bureau`` and its client's label, for tables that know the loan only."""
    return bureau.select("sk_id_curr", "sk_id_bureau").dropDuplicates(["sk_id_bureau"]).join(clients, "sk_id_curr").drop("sk_id_curr")


def attach_label(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """``rows`` that have a label, with it as last column; ``labels`` has one row for each value of its first column."""
    return rows.join(labels, labels.columns[0]).select(*rows.columns, labels.columns[1])
