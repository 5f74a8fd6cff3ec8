"""Exact running totals over ordered values, partitioned so that no task holds a whole group.

A window partitioned only by a group key (a fold, a feature) sends every value of the group to
one task. Instead, values are first cut into buckets at approximate quantiles of their group;
each bucket's totals are summed over the earlier buckets (a small table), and the exact running
sum inside a bucket comes from a window partitioned by (group, bucket). Bucket edges only
affect balance, never the result, because equal values always share a bucket.

The input must have one row per (group, value) - typically value counts - so that there are
no ties inside the window. Groups must be few (folds, features, tree nodes): the per-group
bucket edges and bucket offsets, at most groups x buckets rows, are broadcast, so the large
input is never shuffled by group alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_BUCKETS = 64


def running_totals(df: DataFrame, groups: list[str], order: str, sums: list[str], descending: bool = False,
                   inclusive: bool = False, prefix: str = "cum_", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``{prefix}{c}`` = sum of ``c`` over the group's rows ordered before this row
    (and this row too when ``inclusive``), for each ``c`` in ``sums``.

    ``descending`` orders from the largest value down. ``order`` must be numeric.
    """
    groups = list(groups)
    key = -F.col(order).cast("double") if descending else F.col(order).cast("double")
    keyed = df.withColumn("_rt_key", key)
    probs = [i / buckets for i in range(1, buckets)]
    if groups:
        # One small array of bucket edges per group, joined back on the group key.
        bounds = keyed.groupBy(*groups).agg(F.percentile_approx("_rt_key", probs, 10 * buckets).alias("_rt_bounds"))
        keyed = keyed.join(F.broadcast(bounds), groups, "left")
    else:
        edges = keyed.agg(F.percentile_approx("_rt_key", probs, 10 * buckets)).collect()[0][0] or []
        keyed = keyed.withColumn("_rt_bounds", F.array(*[F.lit(float(e)) for e in edges]).cast("array<double>"))
    keyed = keyed.withColumn(
        "_rt_bucket", F.size(F.filter(F.coalesce("_rt_bounds", F.array().cast("array<double>")),
                                      lambda b: b < F.col("_rt_key")))
    ).drop("_rt_bounds")

    totals = keyed.groupBy(*groups, "_rt_bucket").agg(*[F.sum(c).alias(f"_rt_tot_{c}") for c in sums])
    earlier = Window.partitionBy(*groups).orderBy("_rt_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_rt_bucket",
                            *[F.coalesce(F.sum(f"_rt_tot_{c}").over(earlier), F.lit(0)).alias(f"_rt_off_{c}") for c in sums])
    joined = keyed.join(F.broadcast(offsets), groups + ["_rt_bucket"], "inner")
    within = Window.partitionBy(*groups, "_rt_bucket").orderBy("_rt_key").rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    added = [(F.col(f"_rt_off_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(f"{prefix}{c}") for c in sums]
    return joined.select(*df.columns, *added)
