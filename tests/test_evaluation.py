import numpy as np
import pandas as pd

from riskframe.functions.ranks import running_totals
from riskframe.operators import evaluation
from riskframe.plans import evaluation as jobs
from oracle import assert_matches_sql


def test_rule_reports_match_sql(spark, sf_dir):
    assert_matches_sql(jobs.roc_auc(spark, sf_dir), sf_dir, evaluation.ROC_AUC_SQL)
    assert_matches_sql(jobs.roc_curve(spark, sf_dir), sf_dir, evaluation.ROC_CURVE_SQL)
    assert_matches_sql(jobs.precision_recall_curve(spark, sf_dir), sf_dir, evaluation.PRECISION_RECALL_SQL)
    assert_matches_sql(jobs.confusion_matrix(spark, sf_dir), sf_dir, evaluation.CONFUSION_MATRIX_SQL)
    assert_matches_sql(jobs.abstention_band(spark, sf_dir), sf_dir, evaluation.ABSTENTION_BAND_SQL)


def test_auc_example(spark):
    df = spark.createDataFrame([(1, 0, 0.2, 0), (2, 0, 0.6, 0), (3, 1, 0.6, 0), (4, 1, 0.9, 0)],
                               "sk_id_curr long, label int, score double, fold int")
    got = {r.fold: r.auc for r in evaluation.roc_auc(df).collect()}
    assert got[0] == 0.875 and got[None] == 0.875


def test_running_totals_many_buckets(spark):
    rng = np.random.default_rng(1)
    vals = rng.integers(0, 500, 3000)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 3000), "v": vals.astype(float), "c": 1})
    agg = pdf.groupby(["g", "v"], as_index=False)["c"].sum()
    df = spark.createDataFrame(agg)
    got = running_totals(df, ["g"], "v", ["c"], buckets=16).toPandas().sort_values(["g", "v"])
    exp = agg.sort_values(["g", "v"]).copy()
    exp["cum_c"] = exp.groupby("g")["c"].cumsum() - exp["c"]
    assert (got["cum_c"].to_numpy() == exp["cum_c"].to_numpy()).all()


def test_fold_metrics_summary(spark, sf_dir):
    rows = jobs.fold_metrics(spark, sf_dir).collect()
    folds = [r for r in rows if r.fold is not None]
    summary = [r for r in rows if r.fold is None][0]
    assert summary.n == sum(r.n for r in folds)
    assert abs(summary.accuracy - np.mean([r.accuracy for r in folds])) < 1e-12
    assert abs(summary.auc_std - np.std([r.auc for r in folds])) < 1e-12
    aucs = {r.fold: r.auc for r in jobs.roc_auc(spark, sf_dir).collect()}
    for r in folds:
        assert abs(r.auc - aucs[r.fold]) < 1e-12


def test_mean_roc_band_against_numpy(spark, sf_dir):
    band = jobs.mean_roc_band(spark, sf_dir).toPandas().sort_values("grid_index")
    roc = jobs.roc_curve(spark, sf_dir).toPandas()
    grid = np.linspace(0, 1, 100)
    curves = []
    for _, g in roc.groupby("fold"):
        pts = pd.concat([pd.DataFrame({"fpr": [0.0], "tpr": [0.0]}), g[["fpr", "tpr"]]])
        pts = pts.groupby("fpr", as_index=False)["tpr"].max().sort_values("fpr")
        y = np.interp(grid, pts.fpr.to_numpy(), pts.tpr.to_numpy())
        y[0] = 0.0
        curves.append(y)
    mean = np.mean(curves, axis=0)
    std = np.std(curves, axis=0)
    mean[-1] = 1.0
    assert np.allclose(band.mean_tpr.to_numpy(), mean, atol=1e-9)
    assert np.allclose(band.std_tpr.to_numpy(), std, atol=1e-9)
    assert abs(band.mean_auc.iloc[0] - np.trapezoid(mean, grid)) < 1e-9


def test_holdout_is_repeatable_and_sized(spark, sf_dir):
    a = jobs.holdout_split(spark, sf_dir)
    b = jobs.holdout_split(spark, sf_dir.replace("sf0.01", "sf0.01")).repartition(5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    big = spark.range(0, 20000).withColumnRenamed("id", "sk_id_curr")
    share = evaluation.holdout_split(big).where("in_holdout").count() / 20000
    assert abs(share - 0.3) < 0.02


def test_balanced_folds(spark, sf_dir):
    folds = jobs.fold_assignment(spark, sf_dir).toPandas()
    apps = pd.read_parquet(f"{sf_dir}/applications.parquet")
    labelled = apps[apps.target.notna()]
    assert len(folds) == len(labelled) and folds.sk_id_curr.is_unique
    merged = folds.merge(labelled[["sk_id_curr", "target"]], on="sk_id_curr")
    for _, g in merged.groupby("target"):
        sizes = g.fold.value_counts().reindex(range(5), fill_value=0)
        assert sizes.max() - sizes.min() <= 1
    again = jobs.fold_assignment(spark, sf_dir).toPandas()
    assert folds.sort_values("sk_id_curr").fold.tolist() == again.sort_values("sk_id_curr").fold.tolist()
