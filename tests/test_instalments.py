from riskframe.operators import instalments
from riskframe.plans import credit
from oracle import assert_matches_sql


def test_payment_behaviour_matches_sql(spark, sf_dir):
    assert_matches_sql(credit.installment_payment_behaviour(spark, sf_dir), sf_dir, instalments.PAYMENT_BEHAVIOUR_SQL)


def test_payment_behaviour_by_hand(spark):
    rows = [
        (1, 10, 1.0, 1, -30.0, -28.0, 100.0, 60.0),   # paid late in two parts
        (1, 10, 1.0, 1, -30.0, -31.0, 100.0, 40.0),
        (1, 10, 1.0, 1, -30.0, -31.0, 100.0, 40.0),   # exact repeat
        (1, 10, 1.0, 2, -10.0, None, 100.0, None),     # unpaid
        (2, 20, 1.0, 1, -5.0, -6.0, 50.0, 20.0),       # early, underpaid
    ]
    df = spark.createDataFrame(rows, "sk_id_curr long, sk_id_prev long, num_instalment_version double, "
                                     "num_instalment_number int, days_instalment double, days_entry_payment double, "
                                     "amt_instalment double, amt_payment double")
    got = {r.sk_id_curr: r for r in instalments.payment_behaviour(df).collect()}
    a = got[1]
    assert (a.instalments, a.paid_instalments, a.unpaid_instalments) == (2, 1, 1)
    assert a.late_share == 1.0 and a.mean_days_late == 2.0 and a.underpaid_share == 0.5
    assert (a.total_due, a.total_paid, a.paid_ratio) == (200.0, 100.0, 0.5)
    b = got[2]
    assert b.late_share == 0.0 and b.mean_days_late == 0.0 and b.underpaid_share == 1.0
