import pytest

from riskframe.operators import relational
from riskframe.plans import credit


def test_blocks_join_with_zero_gaps(spark):
    a = spark.createDataFrame([(1, 2.0), (2, 3.0)], "sk_id_curr long, x double")
    b = spark.createDataFrame([(2, 5), (3, 7)], "sk_id_curr long, y int")
    got = {r.sk_id_curr: (r.x, r.y) for r in relational.join_feature_blocks([a, b]).collect()}
    assert got == {1: (2.0, 0), 2: (3.0, 5), 3: (0.0, 7)}


def test_blocks_with_shared_names_are_refused(spark):
    a = spark.createDataFrame([(1, 2.0)], "sk_id_curr long, x double")
    with pytest.raises(ValueError):
        relational.join_feature_blocks([a, a])


def test_client_feature_table_keys(spark, sf_dir):
    table = credit.client_feature_table(spark, sf_dir)
    keys = set()
    for name in ("bureau", "credit_card_balance", "installments_payments"):
        keys |= {r[0] for r in spark.read.parquet(f"{sf_dir}/{name}.parquet").select("sk_id_curr").distinct().collect()}
    assert table.count() == len(keys) == table.select("sk_id_curr").distinct().count()
    assert table.where("credits_cnt IS NULL OR amt_balance_mean IS NULL OR instalments IS NULL").count() == 0
