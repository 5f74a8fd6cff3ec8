import math

from pyspark.sql import functions as F

from riskframe.functions import finance
from riskframe.operators import applicant
from riskframe.plans import applications as jobs
from oracle import assert_matches_sql


def test_document_features_match_sql(spark, sf_dir):
    assert_matches_sql(jobs.applicant_document_features(spark, sf_dir), sf_dir, applicant.DOC_FEATURES_SQL)


def test_ratio_features_match_sql(spark, sf_dir):
    assert_matches_sql(jobs.applicant_ratio_features(spark, sf_dir), sf_dir, applicant.RATIO_FEATURES_SQL)


def test_income_gap_matches_sql(spark, sf_dir):
    assert_matches_sql(jobs.income_gap_by_group(spark, sf_dir), sf_dir, applicant.INCOME_GAP_SQL)


def test_annuity_payment_matches_sql(spark, sf_dir):
    assert_matches_sql(jobs.annuity_payment(spark, sf_dir), sf_dir, applicant.ANNUITY_PAYMENT_SQL, digits=5)


def test_document_delay_boundaries(spark):
    df = spark.createDataFrame([(1, -10000, -10000 + d) for d in (5143, 5144, 5325, 5326)],
                               "sk_id_curr long, days_birth int, days_id_publish int")
    exprs = applicant.document_features(df)
    got = [r[0] for r in df.orderBy("days_id_publish").select(exprs["flag_doc_change_delay"]).collect()]
    assert got == [0, 1, 1, 0]


def test_external_score_mean_divides_by_three(spark):
    df = spark.createDataFrame([(0.6, None, 0.3), (None, None, None)], "ext_source_1 double, ext_source_2 double, ext_source_3 double")
    e = applicant.ratio_features(df)["ext_source_weighted"]
    got = [r[0] for r in df.select(e).collect()]
    assert abs(got[0] - 0.3) < 1e-12 and got[1] == 0.0


def test_annuity_and_rate_examples(spark):
    df = spark.createDataFrame([(1000.0, 88.848789, 12)], "s double, a double, n int")
    row = finance.with_implied_annual_rate(df, "s", "a", "annual").select(
        finance.annuity(F.col("s"), F.lit(0.01), F.col("n")).alias("pay"),
        finance.implied_monthly_rate(F.col("s"), F.col("a"), F.col("n")).alias("r"),
        "annual",
    ).collect()[0]
    assert abs(row.pay - 88.848789) < 1e-6
    assert abs(row.r - 0.01) < 1e-8
    assert row.annual == 0.12


def test_rate_table_round_trip(spark, sf_dir):
    table = jobs.loan_rate_table(spark, sf_dir)
    prev = spark.read.parquet(f"{sf_dir}/previous_applications.parquet").select("sk_id_prev", "amt_credit", "amt_annuity")
    checked = table.join(prev, "sk_id_prev").where("monthly_rate IS NOT NULL").select(
        "amt_annuity", finance.annuity(F.col("amt_credit"), F.col("monthly_rate"), F.col("term")).alias("back")
    )
    worst = checked.select(F.max(F.abs(F.col("back") / F.col("amt_annuity") - 1))).collect()[0][0]
    assert worst < 1e-9
    per_loan = table.groupBy("sk_id_prev").count().select(F.min("count"), F.max("count")).collect()[0]
    assert tuple(per_loan) == (60, 60)
    # The first candidate term never has a positive rate.
    first = table.groupBy("sk_id_prev").agg(F.min_by("monthly_rate", "term").alias("r"))
    assert first.where("r IS NOT NULL").count() == 0


def test_rates_near_zero_and_very_large_ones(spark):
    """The loans are made up: term times payment exceeds the credit by a rounding error, or the payment exceeds it by far."""
    loans = [(k, round(k * a / 100, 2), a / 100) for k in (1, 7, 12, 60) for a in range(100001, 100900, 7)]
    loans += [(0, 12000.0, math.nextafter(1000.0, 2000.0)), (0, 1.0, 1e6), (0, 2147483647.0, 1.0)]
    df = spark.createDataFrame([(i, s, a) for i, (_, s, a) in enumerate(loans)], "sk_id_prev long, amt_credit double, amt_annuity double")
    rows = applicant.loan_rate_table(df).collect()
    assert len(rows) == 60 * (len(loans) - 1)  # terms of the last loan don't fit an integer
    for r in rows:
        _, s, a = loans[r.sk_id_prev]
        assert (r.monthly_rate is None) == (r.term * a <= s)
        if r.monthly_rate is not None:
            assert r.monthly_rate > 0
            assert abs(s * r.monthly_rate / -math.expm1(-r.term * math.log1p(r.monthly_rate)) / a - 1) < 1e-9


def test_implied_rate_brute_force(spark, sf_dir):
    apps = spark.read.parquet(f"{sf_dir}/applications.parquet").select("sk_id_curr", "amt_credit", "amt_annuity")
    got = {r.sk_id_curr: r.amt_interest_rate for r in applicant.implied_interest_rate(apps).collect()}
    for r in apps.collect():
        s, a = r.amt_credit, r.amt_annuity
        expected = None
        if s is not None and a is not None and s > 0 and a > 0:
            n0 = math.floor(s / a)
            for n in range(n0, n0 + 60):
                if n * a <= s:
                    continue
                lo, hi = 0.0, a / s
                for _ in range(200):
                    mid = (lo + hi) / 2
                    pay = s * mid * (1 + mid) ** n / ((1 + mid) ** n - 1)
                    lo, hi = (lo, mid) if pay > a else (mid, hi)
                if 12 * lo >= 0.05 - 1e-12:
                    expected = min(max(round(12 * lo, 5), 0.05), 0.8)
                    break
        g = got[r.sk_id_curr]
        if expected is None:
            assert g is None
        else:
            assert g is not None and abs(g - expected) < 1e-5 + 1e-12


def test_application_features_keeps_rows_and_columns(spark, sf_dir):
    out = jobs.application_features(spark, sf_dir)
    apps = spark.read.parquet(f"{sf_dir}/applications.parquet")
    assert out.count() == apps.count()
    assert len(out.columns) == len(apps.columns) + 13


def test_tiny_annuity_has_no_rate(spark):
    df = spark.createDataFrame([(1, 1.0e6, 1.0e-6)], "sk_id_curr long, amt_credit double, amt_annuity double")
    assert applicant.implied_interest_rate(df).collect()[0].amt_interest_rate is None
