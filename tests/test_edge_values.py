"""Inputs at the edges of what the operators promise; all rows are made up for the tests."""
import pytest

from riskframe.operators import evaluation
from riskframe.sources.csv_io import export_and_read_back


def test_csv_keeps_spaces_empty_texts_quotes_and_line_breaks(spark, tmp_path):
    rows = [(1, " lead"), (2, "trail "), (3, ""), (4, None), (5, 'a "b", c'), (6, "two\nlines"), (7, "\\")]
    back = export_and_read_back(spark, spark.createDataFrame(rows, "id long, text string"), str(tmp_path / "out"), ["id", "text"])
    assert sorted(map(tuple, back.collect())) == rows


def test_median_of_a_column_with_one_heavy_value(spark, monkeypatch):
    from riskframe.functions import quantiles
    monkeypatch.setattr(quantiles, "COLLECT_LIMIT", 5)
    values = [7.0] * 5_000 + [float(i) for i in range(100, 160)] + [float(-i) for i in range(1, 40)]
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted(values)
    assert quantiles.exact_median(frame, "v") == 7.0
    assert [quantiles.order_statistic(frame, r) for r in (0, 38, 5_050, 5_098)] == [ordered[r] for r in (0, 38, 5_050, 5_098)]


def test_folds_are_balanced_without_exchange_reuse(spark):
    apps = spark.range(20_001).selectExpr("id AS sk_id_curr", "CAST(id % 7 = 0 AS int) AS target")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        sizes = evaluation.balanced_folds(apps, k=5).groupBy("target", "fold").count().collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    for target in (0, 1):
        own = [r["count"] for r in sizes if r.target == target]
        assert len(own) == 5 and max(own) - min(own) <= 1
