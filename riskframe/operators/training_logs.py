"""Model training logs: per-epoch mean losses and the epochs that improve validation loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

EPOCH_KEYS = ("run_id", "model", "split", "epoch")


def loss_by_epoch(log: DataFrame) -> DataFrame:
    """Per run, model, split and epoch: distinct batches with a usable loss and their mean loss.

    Exactly repeated rows count once; NULL and NaN losses are skipped.
    """
    loss = F.col("loss")
    usable = loss.isNotNull() & ~F.isnan(loss)
    return log.dropDuplicates().groupBy(*EPOCH_KEYS).agg(
        F.count_distinct(F.when(usable, F.col("batch"))).alias("batches"),
        F.avg(F.when(usable, loss)).alias("mean_loss"))


def best_epoch(log: DataFrame, split: str = "valid") -> DataFrame:
    """Per run and model: the epochs whose validation mean beats every earlier epoch, and the
    last of them. The running minimum is a window over one run's epochs (a short series)."""
    means = loss_by_epoch(log).where((F.col("split") == split) & F.col("mean_loss").isNotNull())
    earlier = Window.partitionBy("run_id", "model").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    marked = means.withColumn("_prev_min", F.min("mean_loss").over(earlier))
    improving = marked.where(F.col("_prev_min").isNull() | (F.col("mean_loss") < F.col("_prev_min")))
    best = improving.groupBy("run_id", "model").agg(
        F.max_by("epoch", "epoch").alias("best_epoch"), F.max_by("mean_loss", "epoch").alias("best_loss"),
        F.array_sort(F.collect_list("epoch")).alias("improving_epochs"))
    return best.select("run_id", "model", F.col("best_epoch").cast("int"), "best_loss",
                       F.col("improving_epochs").cast("array<int>"))


# DuckDB's isnan misses some NaN bit patterns, so a NaN is recognised by its text form.
LOSS_BY_EPOCH_SQL = """
WITH d AS (SELECT DISTINCT * FROM training_losses)
SELECT run_id, model, split, epoch,
       COUNT(DISTINCT CASE WHEN loss IS NOT NULL AND CAST(loss AS VARCHAR) NOT ILIKE '%nan%' THEN batch END) AS batches,
       AVG(CASE WHEN loss IS NOT NULL AND CAST(loss AS VARCHAR) NOT ILIKE '%nan%' THEN loss END) AS mean_loss
FROM d GROUP BY run_id, model, split, epoch
"""

BEST_EPOCH_SQL = """
WITH d AS (SELECT DISTINCT * FROM training_losses),
m AS (
  SELECT run_id, model, epoch, AVG(CASE WHEN loss IS NOT NULL AND CAST(loss AS VARCHAR) NOT ILIKE '%nan%' THEN loss END) AS mean_loss
  FROM d WHERE split = 'valid' GROUP BY run_id, model, epoch
), v AS (SELECT * FROM m WHERE mean_loss IS NOT NULL),
w AS (
  SELECT *, MIN(mean_loss) OVER (PARTITION BY run_id, model ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM v
), imp AS (SELECT * FROM w WHERE prev IS NULL OR mean_loss < prev)
SELECT run_id, model, CAST(MAX(epoch) AS INTEGER) AS best_epoch, arg_max(mean_loss, epoch) AS best_loss,
       list_sort(list(CAST(epoch AS INTEGER))) AS improving_epochs
FROM imp GROUP BY run_id, model
"""
