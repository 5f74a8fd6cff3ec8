"""Jobs stay exact when one key holds a third of all rows."""

import numpy as np
import pandas as pd

from riskframe.operators import history, instalments


def test_history_with_a_hot_loan(spark):
    rng = np.random.default_rng(11)
    statuses = np.array(list("CX012345"))
    hot = pd.DataFrame({"sk_id_bureau": 1, "months_balance": -rng.integers(0, 90, 3000),
                        "status": rng.choice(statuses, 3000)})
    rest = pd.DataFrame({"sk_id_bureau": rng.integers(2, 400, 6000), "months_balance": -rng.integers(0, 90, 6000),
                         "status": rng.choice(statuses, 6000)})
    balance = pd.concat([hot, rest]).astype({"sk_id_bureau": "int64", "months_balance": "int32"})
    owners = pd.DataFrame({"sk_id_bureau": np.arange(1, 400), "sk_id_curr": np.where(np.arange(1, 400) < 150, 7, np.arange(1, 400) % 23)})
    got = {r.sk_id_curr: r for r in history.credit_history_features(
        spark.createDataFrame(owners), spark.createDataFrame(balance).repartition(16)).collect()}
    loans = balance.groupby("sk_id_bureau").agg(
        c=("status", lambda s: int((s == "C").any())), d1=("status", lambda s: int((s == "1").any())))
    loans = loans.join(owners.set_index("sk_id_bureau"), how="inner")
    per_client = loans.groupby("sk_id_curr").agg(closed=("c", "sum"), n=("c", "size"), d1=("d1", "sum"))
    assert set(got) == set(per_client.index)
    for k, r in per_client.iterrows():
        g = got[k]
        assert (g.closed_credit_cnt, g.credits_cnt, g.dpd_1_cnt) == (r.closed, r.n, r.d1)


def test_instalments_with_a_hot_client(spark):
    rng = np.random.default_rng(5)
    n = 9000
    client = np.where(np.arange(n) < n // 3, 1, rng.integers(2, 200, n))
    df = pd.DataFrame({
        "sk_id_curr": client.astype("int64"), "sk_id_prev": (client * 10 + rng.integers(0, 3, n)).astype("int64"),
        "num_instalment_version": 1.0, "num_instalment_number": rng.integers(1, 40, n).astype("int32"),
        "days_instalment": -100.0, "days_entry_payment": -100.0 + rng.integers(-5, 5, n),
        "amt_instalment": 100.0, "amt_payment": rng.choice([100.0, 50.0], n),
    })
    got = {r.sk_id_curr: r for r in instalments.payment_behaviour(spark.createDataFrame(df).repartition(12)).collect()}
    d = df.drop_duplicates()
    inst = d.groupby(["sk_id_curr", "sk_id_prev", "num_instalment_version", "num_instalment_number"]).agg(
        paid=("amt_payment", "sum"), last=("days_entry_payment", "max"), due=("amt_instalment", "max"))
    per = inst.groupby("sk_id_curr").agg(n=("paid", "size"), total_paid=("paid", "sum"),
                                         late=("last", lambda s: int((s > -100).sum())))
    for k, r in per.iterrows():
        g = got[k]
        assert g.instalments == r.n and abs(g.total_paid - r.total_paid) < 1e-6
        assert abs(g.late_share - r.late / r.n) < 1e-12
