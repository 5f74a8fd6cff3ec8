import numpy as np
import pandas as pd
from pyspark.sql import Row

from riskframe.operators import bureau, cards
from riskframe.plans import credit
from oracle import assert_matches_sql


def test_overdue_summary_matches_sql(spark, sf_dir):
    assert_matches_sql(credit.bureau_overdue_summary(spark, sf_dir), sf_dir, bureau.BUREAU_OVERDUE_SUMMARY_SQL)


def test_type_counts_matches_sql(spark, sf_dir):
    assert_matches_sql(credit.bureau_type_counts(spark, sf_dir), sf_dir, bureau.BUREAU_TYPE_COUNTS_SQL)


def test_card_first_last_matches_sql(spark, sf_dir):
    assert_matches_sql(credit.card_first_last(spark, sf_dir), sf_dir, cards.CARD_FIRST_LAST_SQL)


def test_card_recent_ratio_matches_sql(spark, sf_dir):
    assert_matches_sql(credit.card_recent_ratio(spark, sf_dir), sf_dir, cards.CARD_RECENT_RATIO_SQL)


def test_recent_ratio_example(spark):
    df = spark.createDataFrame(
        [Row(sk_id_curr=1, sk_id_prev=5, months_balance=-5, amt_balance=10.0),
         Row(sk_id_curr=1, sk_id_prev=5, months_balance=-3, amt_balance=20.0),
         Row(sk_id_curr=1, sk_id_prev=5, months_balance=-1, amt_balance=None)],
        "sk_id_curr long, sk_id_prev long, months_balance int, amt_balance double",
    )
    r = cards.recent_ratio(df).collect()[0]
    assert abs(r.amt_balance_mean_recent_ratio - 4 / 3) < 1e-12
    assert r.amt_balance_std_recent_ratio == 0.0


def test_first_last_ties_take_smallest(spark):
    df = spark.createDataFrame(
        [(1, 7, -2, 5.0, None), (1, 7, -2, 3.0, 1.0), (1, 8, -1, None, 2.0), (1, 6, -1, 9.0, None), (2, 1, 0, None, None)],
        "sk_id_curr long, sk_id_prev long, months_balance int, amt_balance double, amt_payment_current double",
    )
    got = {r.sk_id_curr: r for r in cards.first_last(df).collect()}
    assert (got[1].amt_balance_first, got[1].amt_balance_last) == (3.0, 9.0)
    assert (got[1].amt_payment_current_first, got[1].amt_payment_current_last) == (1.0, 2.0)
    assert got[2].amt_balance_first is None


def test_card_features_shape(spark, sf_dir):
    df = credit.card_features(spark, sf_dir)
    assert len(df.columns) == 1 + 19 * 7 * 2
    assert df.count() == df.select("sk_id_curr").distinct().count()
    assert df.where("amt_balance_mean IS NULL").count() == 0


def test_bureau_features_agree_with_long_counts(spark, sf_dir):
    wide = credit.bureau_features(spark, sf_dir)
    long = credit.bureau_type_counts(spark, sf_dir).collect()
    by_key = {r.sk_id_curr: r.asDict() for r in wide.collect()}
    for r in long:
        row = by_key[r.sk_id_curr]
        s = bureau.column_suffix(r.credit_type)
        assert (row[f"cnt_{s}"], row[f"dpd_{s}"], row[f"closed_cnt_{s}"]) == (r.loans, r.overdue_loans, r.closed_loans)


def test_card_features_match_pandas(spark, sf_dir):
    table = pd.read_parquet(f"{sf_dir}/credit_card_balance.parquet")
    got = credit.card_features(spark, sf_dir).toPandas().set_index("sk_id_curr")
    assert set(got.index) == set(table.sk_id_curr)

    def measured(rows, column):
        rows = rows.dropna(subset=[column])
        v = rows[column].astype(float)
        if not len(v):
            return dict.fromkeys(cards.ALL_AGGS, np.nan)
        early = rows.sort_values(["months_balance", "sk_id_prev", column])[column]
        late = rows.sort_values(["months_balance", "sk_id_prev", column], ascending=[False, False, True])[column]
        return {"mean": v.mean(), "std": v.std(), "var": v.var(), "first": early.iloc[0], "last": late.iloc[0], "min": v.min(), "max": v.max()}

    for client, rows in list(table.groupby("sk_id_curr"))[:40]:
        for column in cards.CARD_MEASURES:
            every, recent = measured(rows, column), measured(rows[rows.months_balance >= -3], column)
            for a in cards.ALL_AGGS:
                ratio = recent[a] / every[a] if every[a] and not np.isnan(every[a]) else 0.0
                for name, value in ((f"{column}_{a}", every[a]), (f"{column}_{a}_recent_ratio", ratio)):
                    assert np.isclose(got.at[client, name], np.nan_to_num(value), rtol=1e-6, atol=1e-9), (client, name)
