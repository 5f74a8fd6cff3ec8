"""Splits, folds and binary classifier evaluation as distributed jobs.

Scores are evaluated from value counts: rows are counted per (group, score) with the two
class counts side by side, and every rank-based quantity (AUC, ROC and precision-recall
points) comes from exact running totals of those counts (``functions.ranks``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.ranks import running_totals
from ..plans.output import persist_result

HOLDOUT_SEED = 42
FOLD_SEED = 42
# Groups are labelled with this value internally for "all rows"; it is NULL in results.
ALL_ROWS = -1
# Decision bands (bottom, top) for deciding only confident cases.
ABSTENTION_BANDS = ((0.1, 0.8), (0.05, 0.9))
ROC_GRID_POINTS = 100


def key_hash_unit(key: Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on the key and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)).cast("double") / float(1 << 52)


def holdout_split(df: DataFrame, key: str = "sk_id_curr", share: float = 0.3, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Repeatable holdout: ``in_holdout`` depends only on the key and the seed."""
    return df.select(key, (key_hash_unit(F.col(key), seed) < share).alias("in_holdout"))


def balanced_folds(df: DataFrame, k: int = 5, key: str = "sk_id_curr", label: str = "target",
                   seed: int = FOLD_SEED) -> DataFrame:
    """Assign each row a fold in 0..k-1 so that fold sizes within each label differ by at most 1.

    Rows of a label are put in a fixed pseudo-random order (hash of key and seed, then key) and
    dealt out round-robin. The global position within the label is computed without a
    single-task window: the data is range-partitioned and sorted on (label, hash, key), each
    partition counts its rows per label, and a small table of those counts gives every
    partition its starting offset.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    keyed = df.select(key, label, h.alias("_h"))
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    ordered = keyed.repartitionByRange(parts, label, "_h", key).sortWithinPartitions(label, "_h", key)
    # Within a partition, ids increase in sorted order and rows of one label are contiguous.
    local = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    # Written once, so that the counts and the rows see the same partitions.
    local = persist_result(df.sparkSession, local.drop("_h"), "fold-order")
    counts = local.groupBy("_pid", label).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(label).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", label, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per (partition, label): broadcast next to the rows.
    ranked = local.join(F.broadcast(offsets), ["_pid", label], "inner")
    position = F.col("_offset") + (F.col("_mid") - F.col("_first"))
    return ranked.select(key, label, F.pmod(position, F.lit(k)).cast("int").alias("fold"))


def scored_rows(apps: DataFrame, score: Column | None = None) -> DataFrame:
    """Labelled rows with the external-score rule: score = 1 - ext_source_2, fold = key mod 5."""
    score = score if score is not None else (F.lit(1.0) - F.col("ext_source_2"))
    return apps.where(F.col("target").isNotNull() & F.col("ext_source_2").isNotNull()).select(
        "sk_id_curr", F.col("target").cast("int").alias("label"), score.alias("score"),
        F.pmod(F.col("sk_id_curr"), F.lit(5)).cast("int").alias("fold"))


def score_counts(scored: DataFrame, groups=("fold",), with_all: bool = True) -> DataFrame:
    """Class counts per (group, distinct score); optionally also per score over all rows."""
    cnt = [F.count(F.when(F.col("label") == 0, 1)).alias("c0"), F.count(F.when(F.col("label") == 1, 1)).alias("c1")]
    per_group = scored.groupBy(*groups, "score").agg(*cnt)
    if not with_all:
        return per_group
    overall = scored.groupBy("score").agg(*cnt)
    for g in groups:
        overall = overall.withColumn(g, F.lit(ALL_ROWS).cast(scored.schema[g].dataType))
    return per_group.unionByName(overall)


def auc_from_counts(counts: DataFrame, groups=("fold",)) -> DataFrame:
    """AUC per group: P(score of a class-1 row > score of a class-0 row), ties counting half."""
    below = running_totals(counts, list(groups), "score", ["c0"], prefix="below_")
    agg = below.groupBy(*groups).agg(
        F.sum(F.col("c1").cast("double") * (F.col("below_c0") + F.col("c0") / 2.0)).alias("_u"),
        F.sum("c0").alias("n0"), F.sum("c1").alias("n1"))
    return agg.select(*groups, F.when((F.col("n0") > 0) & (F.col("n1") > 0),
                                      F.col("_u") / (F.col("n0").cast("double") * F.col("n1"))).alias("auc"))


def _restore_all(df: DataFrame, col: str = "fold") -> DataFrame:
    return df.withColumn(col, F.when(F.col(col) == ALL_ROWS, F.lit(None)).otherwise(F.col(col)).cast("int"))


def roc_auc(scored: DataFrame) -> DataFrame:
    return _restore_all(auc_from_counts(score_counts(scored)))


def curve_points(scored: DataFrame) -> DataFrame:
    """Per fold and distinct score s: class counts with score >= s and the fold's totals."""
    counts = score_counts(scored, with_all=False)
    cum = running_totals(counts, ["fold"], "score", ["c0", "c1"], descending=True, inclusive=True, prefix="ge_")
    totals = counts.groupBy("fold").agg(F.sum("c0").alias("n0"), F.sum("c1").alias("n1"))
    # One row per fold: broadcast, so the points are not shuffled by fold alone.
    return cum.join(F.broadcast(totals), "fold")


def roc_curve(scored: DataFrame) -> DataFrame:
    pts = curve_points(scored)
    return pts.select("fold", F.col("score").alias("threshold"),
                      F.when(F.col("n0") > 0, F.col("ge_c0") / F.col("n0")).alias("fpr"),
                      F.when(F.col("n1") > 0, F.col("ge_c1") / F.col("n1")).alias("tpr"))


def precision_recall_curve(scored: DataFrame) -> DataFrame:
    pts = curve_points(scored)
    return pts.select("fold", F.col("score").alias("threshold"),
                      (F.col("ge_c1") / (F.col("ge_c0") + F.col("ge_c1"))).alias("precision"),
                      F.when(F.col("n1") > 0, F.col("ge_c1") / F.col("n1")).alias("recall"))


def mean_roc_band(scored: DataFrame, points: int = ROC_GRID_POINTS) -> DataFrame:
    """Mean ROC curve over folds on a fixed grid, with a one-deviation band and its area.

    ROC points are placed into grid cells (cell j holds fpr in [x_j, x_{j+1})), so only a
    per-fold, per-cell summary (leftmost and rightmost point) is needed to interpolate at
    every grid value; windows then run over at most ``points`` rows per fold.
    """
    roc = roc_curve(scored).where(F.col("fpr").isNotNull() & F.col("tpr").isNotNull())
    folds = roc.select("fold").distinct()
    origin = folds.select("fold", F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    pts = roc.select("fold", "fpr", "tpr").unionByName(origin)
    grid = F.array(*[F.lit(j / (points - 1)) for j in range(points)])
    cells = pts.withColumn("cell", F.size(F.filter(grid, lambda x: x <= F.col("fpr"))) - 1)
    per_cell = cells.groupBy("fold", "cell").agg(
        F.max(F.struct("fpr", "tpr")).alias("right_pt"),
        F.min(F.struct(F.col("fpr"), (-F.col("tpr")).alias("neg_tpr"))).alias("left_raw"))
    per_cell = per_cell.select("fold", "cell", "right_pt",
                               F.struct(F.col("left_raw.fpr").alias("fpr"), (-F.col("left_raw.neg_tpr")).alias("tpr")).alias("left_pt"))
    dense = folds.select("fold", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("cell"))
    table = dense.join(per_cell, ["fold", "cell"], "left").withColumn("x", F.col("cell") / float(points - 1))
    w_before = Window.partitionBy("fold").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    w_after = Window.partitionBy("fold").orderBy("cell").rowsBetween(0, Window.unboundedFollowing)
    table = table.select(
        "fold", "cell", "x", "left_pt",
        F.last("right_pt", ignorenulls=True).over(w_before).alias("prev_pt"),
        F.first("left_pt", ignorenulls=True).over(w_after).alias("next_pt"))
    at_x = F.col("left_pt").isNotNull() & (F.col("left_pt.fpr") == F.col("x"))
    lo = F.when(at_x, F.col("left_pt")).otherwise(F.col("prev_pt"))
    hi = F.col("next_pt")
    slope_val = lo.getField("tpr") + (F.col("x") - lo.getField("fpr")) * (hi.getField("tpr") - lo.getField("tpr")) / (
        hi.getField("fpr") - lo.getField("fpr"))
    value = (F.when(F.col("cell") == 0, F.lit(0.0))
             .when(at_x, F.col("left_pt.tpr"))
             .when(hi.isNull(), lo.getField("tpr"))
             .when(lo.isNull(), hi.getField("tpr"))
             .when(hi.getField("fpr") == lo.getField("fpr"), hi.getField("tpr"))
             .otherwise(slope_val))
    per_fold = table.select("fold", "cell", "x", value.alias("tpr"))
    band = per_fold.groupBy("cell", "x").agg(F.avg("tpr").alias("mean_tpr"), F.stddev_pop("tpr").alias("std_tpr"))
    band = band.withColumn("mean_tpr", F.when(F.col("cell") == points - 1, F.lit(1.0)).otherwise(F.col("mean_tpr")))
    order = Window.orderBy("cell")
    trapezoid = (F.col("x") - F.lag("x").over(order)) * (F.col("mean_tpr") + F.lag("mean_tpr").over(order)) / 2
    band = band.withColumn("_area", F.coalesce(trapezoid, F.lit(0.0)))
    band = band.withColumn("mean_auc", F.sum("_area").over(Window.partitionBy()))
    return band.select(
        F.col("cell").cast("int").alias("grid_index"), F.col("x").alias("fpr"), "mean_tpr", "std_tpr",
        F.greatest(F.col("mean_tpr") - F.col("std_tpr"), F.lit(0.0)).alias("lower_tpr"),
        F.least(F.col("mean_tpr") + F.col("std_tpr"), F.lit(1.0)).alias("upper_tpr"),
        "mean_auc")


def fold_metrics(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per fold: rows, accuracy of (score > threshold) and AUC; plus a summary row (fold NULL)
    with the unweighted mean of each over folds and their population deviations."""
    pred = (F.col("score") > threshold).cast("int")
    per_fold = scored.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.avg((pred == F.col("label")).cast("double")).alias("accuracy"))
    aucs = auc_from_counts(score_counts(scored, with_all=False))
    folds = per_fold.join(aucs, "fold", "left")
    summary = folds.agg(
        F.sum("n").alias("n"), F.avg("accuracy").alias("accuracy"), F.avg("auc").alias("auc"),
        F.stddev_pop("accuracy").alias("accuracy_std"), F.stddev_pop("auc").alias("auc_std"),
    ).withColumn("fold", F.lit(None).cast("int"))
    rows = folds.select(F.col("fold").cast("int"), "n", "accuracy", "auc",
                        F.lit(None).cast("double").alias("accuracy_std"), F.lit(None).cast("double").alias("auc_std"))
    return rows.unionByName(summary.select(*rows.columns))


def confusion_matrix(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Four rows (tn, fp, fn, tp) with counts and shares of all rows; empty cells give 0."""
    pred = F.col("score") > threshold
    y = F.col("label") == 1
    stats = scored.agg(
        F.count(F.lit(1)).alias("_all"),
        F.count(F.when(~y & ~pred, 1)).alias("tn"), F.count(F.when(~y & pred, 1)).alias("fp"),
        F.count(F.when(y & ~pred, 1)).alias("fn"), F.count(F.when(y & pred, 1)).alias("tp"))
    cells = F.array(*[F.struct(F.lit(c).alias("cell"), F.col(c).alias("rows")) for c in ("tn", "fp", "fn", "tp")])
    return stats.select("_all", F.inline(cells)).select(
        "cell", "rows", F.when(F.col("_all") > 0, F.col("rows") / F.col("_all")).alias("share"))


def abstention_band(scored: DataFrame, bands=ABSTENTION_BANDS) -> DataFrame:
    """For each (bottom, top): decide 0 below bottom, 1 above top, abstain otherwise."""
    p, y = F.col("score"), F.col("label")
    aggs = [F.count(F.lit(1)).alias("_all")]
    for i, (bottom, top) in enumerate(bands):
        neg, pos = p < bottom, p > top
        aggs += [F.count(F.when(neg, 1)).alias(f"n_neg{i}"), F.count(F.when(pos, 1)).alias(f"n_pos{i}"),
                 F.count(F.when(neg & (y == 1), 1)).alias(f"e_neg{i}"), F.count(F.when(pos & (y == 0), 1)).alias(f"e_pos{i}")]
    stats = scored.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(b).cast("double").alias("bottom"), F.lit(t).cast("double").alias("top"),
                 F.col(f"n_neg{i}").alias("n_neg"), F.col(f"n_pos{i}").alias("n_pos"),
                 F.col(f"e_neg{i}").alias("e_neg"), F.col(f"e_pos{i}").alias("e_pos"))
        for i, (b, t) in enumerate(bands)])
    return stats.select("_all", F.inline(entries)).select(
        "bottom", "top", "n_neg", "n_pos",
        F.when(F.col("_all") > 0, (F.col("n_neg") + F.col("n_pos")) / F.col("_all")).alias("coverage"),
        F.when(F.col("n_neg") > 0, F.col("e_neg") / F.col("n_neg")).alias("neg_error"),
        F.when(F.col("n_pos") > 0, F.col("e_pos") / F.col("n_pos")).alias("pos_error"))


_SCORED_SQL = """scored AS (
  SELECT sk_id_curr, CAST(target AS INTEGER) AS label, 1 - ext_source_2 AS score, CAST(sk_id_curr % 5 AS INTEGER) AS fold
  FROM applications WHERE target IS NOT NULL AND ext_source_2 IS NOT NULL
)"""

ROC_AUC_SQL = f"""WITH {_SCORED_SQL}, g AS (
  SELECT fold, label, score FROM scored UNION ALL SELECT NULL AS fold, label, score FROM scored
), pairs AS (
  SELECT a.fold, SUM(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS u
  FROM g a JOIN g b ON a.fold IS NOT DISTINCT FROM b.fold AND a.label = 1 AND b.label = 0 GROUP BY a.fold
), n AS (
  SELECT fold, COUNT(*) FILTER (WHERE label = 0) AS n0, COUNT(*) FILTER (WHERE label = 1) AS n1 FROM g GROUP BY fold
)
SELECT n.fold, CASE WHEN n0 > 0 AND n1 > 0 THEN COALESCE(u, 0) / (n0 * n1) END AS auc
FROM n LEFT JOIN pairs ON n.fold IS NOT DISTINCT FROM pairs.fold"""

ROC_CURVE_SQL = f"""WITH {_SCORED_SQL}, t AS (SELECT DISTINCT fold, score FROM scored),
n AS (SELECT fold, COUNT(*) FILTER (WHERE label = 0) AS n0, COUNT(*) FILTER (WHERE label = 1) AS n1 FROM scored GROUP BY fold)
SELECT t.fold, t.score AS threshold,
  CASE WHEN n0 > 0 THEN (SELECT COUNT(*) FROM scored s WHERE s.fold = t.fold AND s.label = 0 AND s.score >= t.score) / n0 END AS fpr,
  CASE WHEN n1 > 0 THEN (SELECT COUNT(*) FROM scored s WHERE s.fold = t.fold AND s.label = 1 AND s.score >= t.score) / n1 END AS tpr
FROM t JOIN n USING (fold)"""

PRECISION_RECALL_SQL = f"""WITH {_SCORED_SQL}, t AS (SELECT DISTINCT fold, score FROM scored),
n AS (SELECT fold, COUNT(*) FILTER (WHERE label = 1) AS n1 FROM scored GROUP BY fold)
SELECT t.fold, t.score AS threshold,
  (SELECT COUNT(*) FROM scored s WHERE s.fold = t.fold AND s.label = 1 AND s.score >= t.score)::DOUBLE
    / (SELECT COUNT(*) FROM scored s WHERE s.fold = t.fold AND s.score >= t.score) AS precision,
  CASE WHEN n1 > 0 THEN (SELECT COUNT(*) FROM scored s WHERE s.fold = t.fold AND s.label = 1 AND s.score >= t.score) / n1 END AS recall
FROM t JOIN n USING (fold)"""

CONFUSION_MATRIX_SQL = f"""WITH {_SCORED_SQL}, cells AS (
  SELECT * FROM (VALUES ('tn', 0, 0), ('fp', 0, 1), ('fn', 1, 0), ('tp', 1, 1)) v(cell, y, p)
)
SELECT cell, COUNT(s.label) AS rows, COUNT(s.label)::DOUBLE / (SELECT COUNT(*) FROM scored) AS share
FROM cells LEFT JOIN scored s ON s.label = cells.y AND (CASE WHEN s.score > 0.5 THEN 1 ELSE 0 END) = cells.p
GROUP BY cell"""

ABSTENTION_BAND_SQL = f"""WITH {_SCORED_SQL}, bands AS (SELECT * FROM (VALUES (0.1, 0.8), (0.05, 0.9)) v(bottom, top))
SELECT CAST(bottom AS DOUBLE) AS bottom, CAST(top AS DOUBLE) AS top,
  COUNT(*) FILTER (WHERE score < bottom) AS n_neg, COUNT(*) FILTER (WHERE score > top) AS n_pos,
  (COUNT(*) FILTER (WHERE score < bottom) + COUNT(*) FILTER (WHERE score > top))::DOUBLE / COUNT(*) AS coverage,
  (COUNT(*) FILTER (WHERE score < bottom AND label = 1))::DOUBLE / NULLIF(COUNT(*) FILTER (WHERE score < bottom), 0) AS neg_error,
  (COUNT(*) FILTER (WHERE score > top AND label = 0))::DOUBLE / NULLIF(COUNT(*) FILTER (WHERE score > top), 0) AS pos_error
FROM bands, scored GROUP BY bottom, top"""
