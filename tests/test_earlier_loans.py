import os

import pytest

from oracle import duckdb_rows, normalise
from riskframe.operators import earlier_loans
from riskframe.plans import credit


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (credit.pos_cash_features, earlier_loans.POS_CASH_FEATURES_SQL),
    (credit.previous_application_features, earlier_loans.PREVIOUS_APPLICATION_FEATURES_SQL)])
def test_features_equal_sql(spark, folder, job, sql):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = job(spark, data_dir)
    columns, expected = duckdb_rows(data_dir, sql)
    assert found.columns == list(columns)
    assert normalise([tuple(r) for r in found.collect()]) == normalise(expected)
