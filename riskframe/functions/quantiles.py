"""Exact order statistics of a numeric column without sending the column to one task.

Spark's exact ``percentile``/``median`` keeps every value of a group in one aggregation buffer.
Here the value range is narrowed instead: approximate quantiles cut the current range into
buckets, one distributed count per bucket finds the bucket holding the wanted rank, and the
search repeats inside it. Once a range holds few distinct values, its (value, count) pairs -
a bounded result - are brought to the driver and walked in order. Each round is one or two
passes over the (filtered) column; the number of rounds grows with log(distinct values).
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLLECT_LIMIT = 100_000
BUCKETS = 1000


def _in_range(v, lo, hi):
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (v >= F.lit(lo))
    if hi is not None:
        cond = cond & (v < F.lit(hi))
    return cond


def order_statistic(values: DataFrame, rank: int, column: str = "v") -> float:
    """The value at 0-based ``rank`` in ascending order of the non-null ``column``."""
    v = F.col(column)
    lo = hi = None
    offset = 0  # values below ``lo``
    while True:
        sub = values.where(_in_range(v, lo, hi))
        distinct = sub.select(F.approx_count_distinct(v, 0.05)).collect()[0][0]
        if distinct <= COLLECT_LIMIT:
            break
        probs = [i / BUCKETS for i in range(1, BUCKETS)]
        bounds = sub.select(F.percentile_approx(v, probs, 10 * BUCKETS)).collect()[0][0]
        cuts = sorted(set(b for b in bounds if (lo is None or b > lo) and (hi is None or b < hi)))
        if not cuts:
            # Almost all rows hold one value: count it on its own, then go on below or above it.
            heavy = bounds[len(bounds) // 2]
            below, equal = sub.agg(F.count(F.when(v < heavy, 1)), F.count(F.when(v == heavy, 1))).first()
            if offset <= rank - below < offset + equal:
                return heavy
            if rank < offset + below:
                hi = heavy
            else:
                lo, offset = math.nextafter(heavy, math.inf), offset + below + equal
            continue
        splits = [lo if lo is not None else float("-inf")] + cuts + [hi if hi is not None else float("inf")]
        bucketed = Bucketizer(splits=splits, inputCol=column, outputCol="_bucket").transform(sub)
        counts = dict(bucketed.groupBy("_bucket").count().collect())
        seen = offset
        for b in range(len(splits) - 1):
            c = counts.get(float(b), 0)
            if seen + c > rank:
                lo = splits[b] if b > 0 or lo is not None else None
                hi = splits[b + 1] if b + 1 < len(splits) - 1 or hi is not None else None
                offset = seen
                break
            seen += c
    sub = values.where(_in_range(v, lo, hi))
    pairs = sorted(sub.groupBy(v).count().collect())
    seen = offset
    for value, c in pairs:
        if seen + c > rank:
            return value
        seen += c
    raise ValueError(f"rank {rank} is outside the column")


def exact_median(df: DataFrame, column: str):
    """Exact median of the non-null values (mean of the two middle values for an even count)."""
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    n = values.count()
    if n == 0:
        return None
    lower = order_statistic(values, (n - 1) // 2)
    upper = lower if n % 2 == 1 else order_statistic(values, n // 2)
    return (lower + upper) / 2
