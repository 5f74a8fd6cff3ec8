import pytest
from pyspark.sql import functions as F

from riskframe.functions.quantiles import exact_median, order_statistic
from riskframe.operators import cleaning
from riskframe.plans import preparation as jobs
from oracle import assert_matches_sql


def test_sentinel_cleaning_matches_sql(spark, sf_dir):
    assert_matches_sql(jobs.sentinel_outlier_cleaning(spark, sf_dir), sf_dir, cleaning.SENTINEL_OUTLIER_CLEANING_SQL)


def test_occupation_fill_matches_sql(spark, sf_dir):
    assert_matches_sql(jobs.occupation_fill(spark, sf_dir), sf_dir, cleaning.OCCUPATION_FILL_SQL)


def test_mode_fill_matches_sql(spark, sf_dir):
    assert_matches_sql(jobs.mode_fill(spark, sf_dir), sf_dir, cleaning.MODE_FILL_SQL)


def test_median_fill_matches_sql(spark, sf_dir):
    assert_matches_sql(jobs.median_fill(spark, sf_dir), sf_dir, cleaning.MEDIAN_FILL_SQL)


def test_mode_ties_take_smallest_and_all_null_stays(spark):
    df = spark.createDataFrame([(1, 2.0, None, "b"), (2, 1.0, None, "a"), (3, None, None, None)],
                               "k long, x double, y double, s string")
    modes = cleaning.column_modes(df, ["x", "y", "s"])
    assert modes == {"x": 1.0, "y": None, "s": "a"}


def test_order_statistics_with_narrowing(spark, monkeypatch):
    import riskframe.functions.quantiles as q

    monkeypatch.setattr(q, "COLLECT_LIMIT", 50)
    monkeypatch.setattr(q, "BUCKETS", 10)
    values = [float(i % 997) for i in range(5000)] + [3.5] * 2000
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted(values)
    for rank in (0, 1, 2499, 3500, 6999):
        assert q.order_statistic(df, rank) == ordered[rank]
    assert exact_median(df, "v") == (ordered[3499] + ordered[3500]) / 2


def test_auto_encode_drops_strings(spark, sf_dir):
    out = jobs.auto_encode(spark, sf_dir)
    assert not [f for f in out.schema.fields if f.dataType.simpleString() == "string"]
    assert "name_education_type_ord" in out.columns and "weekday_appr_process_start_ord" in out.columns


def test_model_matrix_is_numeric_and_scaled(spark, sf_dir):
    out = jobs.model_matrix(spark, sf_dir)
    assert out.count() == spark.read.parquet(f"{sf_dir}/applications.parquet").count()
    labelled = out.where("target IS NOT NULL")
    m, s = labelled.select(F.avg("amt_credit"), F.stddev_pop("amt_credit")).collect()[0]
    assert abs(m) < 1e-9 and abs(s - 1) < 1e-9


def test_goods_price_imputation_laws(spark, small_dir):
    from riskframe.operators import imputation_model

    apps = spark.read.parquet(f"{small_dir}/applications.parquet")
    out = imputation_model.regression_fill(apps, "amt_goods_price", rounds=5)
    joined = out.join(apps.select("sk_id_curr", F.col("amt_goods_price").alias("orig")), "sk_id_curr")
    assert joined.where("amt_goods_price IS NULL").count() == 0
    assert joined.where("orig IS NOT NULL AND orig != amt_goods_price").count() == 0
    assert joined.where("imputed != (orig IS NULL)").count() == 0
    assert out.count() == apps.count()


def test_full_preparation_keeps_rows_and_known_prices(spark, sf_dir):
    from riskframe.plans.preparation import prepare_applications
    from riskframe.sources.tables import read_table

    apps = read_table(spark, sf_dir, "applications")
    prepared = prepare_applications(apps, rounds=3)
    assert "Join" not in prepared._jdf.queryExecution().optimizedPlan().toString()
    got = prepared.toPandas().set_index("sk_id_curr")
    source = apps.toPandas().set_index("sk_id_curr")
    assert sorted(got.index) == sorted(source.index)
    known = source.amt_goods_price.dropna()
    assert (got.amt_goods_price.loc[known.index] == known).all() and got.amt_goods_price.notna().all()
    assert not [c for c in got.columns if got[c].dtype == object]
