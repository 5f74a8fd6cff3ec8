"""Physical plan properties that matter at scale."""

import pytest

from riskframe.plans import credit, evaluation


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _nodes(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def _unpartitioned_windows(df) -> list[str]:
    """Window operators without partition keys: every input row of such a window meets in one task."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return [n.toString()[:120] for n in _nodes(plan) if n.nodeName() == "Window" and n.partitionSpec().isEmpty()]


def test_flagship_scans_monthly_history_once(spark, sf_dir):
    from riskframe.operators import history
    from riskframe.sources.tables import read_table

    df = history.credit_history_features(read_table(spark, sf_dir, "bureau"), read_table(spark, sf_dir, "bureau_balance"))
    plan = _plan(df)
    scans = [l for l in plan.splitlines() if "FileScan parquet" in l and "bureau_balance" in l]
    assert len(scans) == 1
    assert "ReadSchema: struct<sk_id_bureau:bigint,months_balance:int,status:string>" in scans[0]


def test_window_check_sees_unpartitioned_windows(spark, sf_dir):
    # The ROC band's area is a window over its 100 grid rows, which has no partition key.
    assert _unpartitioned_windows(evaluation.mean_roc_band(spark, sf_dir))


def test_card_features_scan_the_card_table_once(spark, sf_dir):
    plan = _plan(credit.card_features(spark, sf_dir))
    assert len([l for l in plan.splitlines() if "FileScan parquet" in l and "credit_card_balance" in l]) == 1
