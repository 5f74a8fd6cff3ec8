import os

import pytest

from oracle import assert_matches_sql
from riskframe.operators import delinquency
from riskframe.plans import credit


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(credit.delinquency_roll_rates(spark, data_dir), data_dir, delinquency.ROLL_RATES_SQL)
    assert_matches_sql(credit.overdue_episodes(spark, data_dir), data_dir, delinquency.OVERDUE_EPISODES_SQL)


def test_made_up_loans(spark):
    """Made-up months: gaps, repeated rows, several statuses in a month and one that is unknown."""
    rows = [(1, -4, 5), (1, -3, 9), (1, -3, 9), (1, -2, 0), (1, -1, 3), (2, -5, 1), (2, -3, 2), (3, -1, 0)]
    got = delinquency.overdue_episodes(spark.createDataFrame(rows, "sk_id_prev long, months_balance int, sk_dpd int"))
    assert sorted(map(tuple, got.collect())) == [(1, -4, -3, 2, 9, True), (1, -1, -1, 1, 3, False), (2, -5, -5, 1, 1, False), (2, -3, -3, 1, 2, False)]
    rows = [(1, -3, "0"), (1, -2, "C"), (1, -2, "1"), (1, -1, "new"), (2, -5, "0"), (2, -3, "0"), (2, -2, "0")]
    got = delinquency.roll_rates(spark.createDataFrame(rows, "sk_id_bureau long, months_balance int, status string"))
    assert sorted(map(tuple, got.collect())) == [("0", "0", 1, 0.5), ("0", "1", 1, 0.5), ("1", "new", 1, 1.0)]
