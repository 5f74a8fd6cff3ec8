from pyspark.sql import Row

from riskframe.operators import history
from riskframe.plans import credit
from oracle import assert_matches_sql


def test_credit_history_matches_sql(spark, sf_dir):
    df = credit.credit_history_features(spark, sf_dir)
    assert_matches_sql(df, sf_dir, history.CREDIT_HISTORY_FEATURES_SQL)


def test_loan_status_flags_matches_sql(spark, sf_dir):
    assert_matches_sql(credit.loan_status_flags(spark, sf_dir), sf_dir, history.LOAN_STATUS_FLAGS_SQL)


def test_history_on_hand_built_rows(spark):
    balance = spark.createDataFrame(
        [
            Row(sk_id_bureau=1, months_balance=-3, status="C"),
            Row(sk_id_bureau=1, months_balance=-2, status="C"),
            Row(sk_id_bureau=1, months_balance=-5, status="1"),
            Row(sk_id_bureau=1, months_balance=-5, status="1"),  # exact repeat
            Row(sk_id_bureau=2, months_balance=-7, status="X"),
            Row(sk_id_bureau=2, months_balance=-4, status="2"),
            Row(sk_id_bureau=3, months_balance=-1, status="0"),  # orphan: not in bureau
        ]
    )
    bureau = spark.createDataFrame(
        [Row(sk_id_curr=10, sk_id_bureau=1), Row(sk_id_curr=10, sk_id_bureau=2), Row(sk_id_curr=11, sk_id_bureau=9)]
    )
    out = {r.sk_id_curr: r for r in history.credit_history_features(bureau, balance).collect()}
    assert set(out) == {10}
    r = out[10]
    assert (r.active_credit_cnt, r.closed_credit_cnt, r.credits_cnt) == (1, 1, 2)
    assert r.closed_credits_rate == 0.5 and r.active_credits_rate == 0.5
    assert (r.dpd_1_cnt, r.dpd_2_cnt, r.dpd_cnt) == (1, 1, 2)
    assert r.dpd_1_rate == 0.5 and r.dpd_3_rate == 0.0
    assert r.last_closed_interval == -3
    assert r.last_active_opened_interval == -7


def test_history_survives_repartitioning(spark, sf_dir):
    from riskframe.sources.tables import read_table

    bureau = read_table(spark, sf_dir, "bureau")
    balance = read_table(spark, sf_dir, "bureau_balance")
    a = history.credit_history_features(bureau, balance)
    b = history.credit_history_features(bureau.repartition(7), balance.repartition(13, "status"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
